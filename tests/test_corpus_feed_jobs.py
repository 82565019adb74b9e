"""Corpus, feature, feed and fixed-model jobs against their expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodscope.plans import corpus_jobs, corpus_sql, feed_jobs, feed_sql, rejects

from conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

CASES = [
    ("label_index", corpus_jobs.label_index, corpus_sql.LABEL_INDEX_SQL),
    ("class_balance", corpus_jobs.class_balance, corpus_sql.CLASS_BALANCE_SQL),
    ("load_labelled_sentences", corpus_jobs.load_labelled_sentences, corpus_sql.LOAD_LABELLED_SENTENCES_SQL),
    ("load_tweet_training_csv", corpus_jobs.load_tweet_training_csv, corpus_sql.LOAD_TWEET_TRAINING_CSV_SQL),
    ("union_sentence_corpora", corpus_jobs.union_sentence_corpora, corpus_sql.UNION_SENTENCE_CORPORA_SQL),
    ("keyed_train_test_split", corpus_jobs.keyed_train_test_split, corpus_sql.KEYED_TRAIN_TEST_SPLIT_SQL),
    ("sentence_tokens", corpus_jobs.sentence_tokens, corpus_sql.SENTENCE_TOKENS_SQL),
    ("tweet_tokens", corpus_jobs.tweet_tokens, corpus_sql.TWEET_TOKENS_SQL),
    ("training_vocabulary", corpus_jobs.training_vocabulary, corpus_sql.TRAINING_VOCABULARY_SQL),
    ("idf_weights", corpus_jobs.idf_weights, corpus_sql.IDF_WEIGHTS_SQL),
    ("tfidf_long", corpus_jobs.tfidf_long, corpus_sql.TFIDF_LONG_SQL),
    ("corpus_overlap", corpus_jobs.corpus_overlap, corpus_sql.CORPUS_OVERLAP_SQL),
    ("feed_word_counts", feed_jobs.feed_word_counts, feed_sql.FEED_WORD_COUNTS_SQL),
    ("top_feed_words", feed_jobs.top_feed_words, feed_sql.TOP_FEED_WORDS_SQL),
    ("top_english_document_words", feed_jobs.top_english_document_words, feed_sql.TOP_ENGLISH_DOCUMENT_WORDS_SQL),
    ("score_feed_batch", feed_jobs.score_feed_batch, feed_sql.SCORE_FEED_BATCH_SQL),
    ("author_positive_share", feed_jobs.author_positive_share, feed_sql.AUTHOR_POSITIVE_SHARE_SQL),
    ("fixed_model_accuracy_by_corpus", feed_jobs.fixed_model_accuracy_by_corpus, feed_sql.FIXED_MODEL_ACCURACY_BY_CORPUS_SQL),
    ("margin_auc_on_training_csv", feed_jobs.margin_auc_on_training_csv, feed_sql.MARGIN_AUC_ON_TRAINING_CSV_SQL),
    ("quarantine_report", feed_jobs.quarantine_report, feed_sql.QUARANTINE_REPORT_SQL),
    ("rejected_rows", rejects.rejected_rows, feed_sql.REJECTED_ROWS_SQL),
    ("topic_sentiment", feed_jobs.topic_sentiment, feed_sql.TOPIC_SENTIMENT_SQL),
    ("author_daily_tone", feed_jobs.author_daily_tone, feed_sql.AUTHOR_DAILY_TONE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))


def test_every_load_keeps_its_rejects(spark, tmp_path):
    from moodscope.plans import log_jobs, review_jobs

    root = data_root("odd")
    want = {(r["source"], r["reason"]): r["n"] for r in feed_jobs.quarantine_report(spark, root).collect()}
    loads = [corpus_jobs.load_labelled_sentences, corpus_jobs.load_tweet_training_csv, log_jobs.parse_scored_log,
             review_jobs.upsert_review_answers]
    got = {}
    for load in loads:
        path = str(tmp_path / load.__name__)
        load(spark, root, rejected=path)
        got |= {(r["source"], r["reason"]): r["count"] for r in spark.read.parquet(path).groupBy("source", "reason").count().collect()}
    assert got == want


def test_loads_read_raw_files(spark, tmp_path):
    from moodscope.plans import log_jobs

    # Reviews, posts and log lines made up for the test.
    (tmp_path / "shop.tsv").write_text('"never closed\t1\nfine\t 1\nbad \t0\n')
    got = corpus_jobs.load_labelled_sentences(spark, "", files=str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("shop", 1, '"never closed', 1), ("shop", 3, "bad ", 0)]
    (tmp_path / "posts.csv").write_text('sentiment,item_id,sentiment_text\n1,7,"so, good"\nx,8,no\n')
    got = corpus_jobs.load_tweet_training_csv(spark, "", files=str(tmp_path / "posts.csv")).collect()
    assert [tuple(r) for r in got] == [("7", "so, good", 1)]
    (tmp_path / "log" / "01").mkdir(parents=True)
    (tmp_path / "log" / "01" / "part-0.csv").write_text("cut\n2026-03-05T14:20:00.161Z,two,1.0\n")
    got = log_jobs.parse_scored_log(spark, "", files=str(tmp_path / "log")).collect()
    assert [(r["sink"], r["part_file"], r["line_no"], r["text"]) for r in got] == [("01", "01/part-0.csv", 2, "two")]
    words = log_jobs.log_word_counts_compat(spark, data_root("sf0.001"), files=str(tmp_path / "log")).collect()
    assert {(r["sink"], r["word"]) for r in words} == {("01", "cut"), ("01", "two")}


def test_an_empty_log_gives_no_rows(spark, tmp_path):
    from moodscope.plans import log_jobs

    for name in ("scored_lines", "stop_words"):
        table = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet")
        table.limit(0 if name == "scored_lines" else 200).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (log_jobs.top_words_from_log, log_jobs.top_word_shares, log_jobs.incremental_log_compaction):
        assert job(spark, str(tmp_path)).count() == 0


def test_models_without_labelled_posts_keep_their_auc_row(spark, tmp_path):
    for name in ("tweet_labels", "stop_words", "term_weights"):
        table = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet")
        (table.where("false") if name == "tweet_labels" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted(tuple(r) for r in feed_jobs.margin_auc_on_training_csv(spark, str(tmp_path)).collect())
    assert got == [("logreg", 0, 0, None), ("svc", 0, 0, None)]


def test_phrases_are_counted_once(spark):
    from moodscope.operators.phrases import score_pairs, word_pairs

    posts = spark.createDataFrame([("new york is new",), ("new york",)], "text string")
    scored = score_pairs(posts.select(F.inline(word_pairs("text"))))
    assert "Generate" not in scored._jdf.queryExecution().toString()
    assert {(r.first_word, r.second_word): r.n for r in scored.collect()} == {("new", "york"): 2, ("york", "is"): 1, ("is", "new"): 1}


def test_topics_are_listed_only_for_posts_that_have_some(spark, tmp_path):
    # Posts made up for the test.
    texts = ["#Win @Bob #win", "a#b c@d.org &#39; x_@y", "#a#b", "##x @", None, "", "no topic", "é#ü #é @z9_!", "(#p)\n@q", "\U0001f600#r"]
    rows = [(i, f"2026-03-05 23:59:59.{i}", "", text) for i, text in enumerate(texts)]
    feed = spark.createDataFrame(rows + rows[:1], "msg_id long, at string, author string, text string").withColumn("received_at", F.to_timestamp("at"))
    feed.withColumn("posted_at", F.col("received_at")).write.parquet(str(tmp_path / "tweet_feed.parquet"))
    for name in ("stop_words", "term_weights"):
        spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = feed_jobs.topic_sentiment(spark, str(tmp_path))
    found = {r.topic: r.n_posts for r in got.collect()}
    assert found == {"#win": 1, "@bob": 1, "#a": 1, "#x": 1, "@z9_": 1, "#p": 1, "@q": 1, "#r": 1}
    filters = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line and "text#" in line]
    assert filters and not any("regexp_extract_all" in line for line in filters)
