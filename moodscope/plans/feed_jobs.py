"""Jobs over the feed and the fixed linear models: word counts, scoring, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.text import drop_words, emphasis_tokens, word_tokens
from moodscope.functions.timeutil import utc_date
from moodscope.operators.linear import score_with_term_weights
from moodscope.operators.metrics import exact_auc
from moodscope.operators.phrases import score_pairs, word_pairs
from moodscope.operators.sketches import approx_distinct, heavy_hitters
from moodscope.operators.validate import count_rejects
from moodscope.operators.words import count_words, top_k, with_shares
from moodscope.operators.reviews import valid_answers
from moodscope.plans.corpus_jobs import valid_sentences
from moodscope.sources.labelled import labelled_posts, labelled_sentences
from moodscope.sources.scored_log import LOG_CSV_OPTIONS, read_log_csv, tag_lines
from moodscope.sources.tables import load_table, scratch_path
from moodscope.sources.vocab import stop_word_list

TOP_K = 10
# A hashtag or mention. The sign stands first in the pattern, as few places of a text have one; what is before it is looked at then.
TOPIC = r"[#@](?<![A-Za-z0-9_&][#@])[A-Za-z0-9_]+"


def _feed_words(spark: SparkSession, root: str, keep=()) -> DataFrame:
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    feed = load_table(spark, root, "tweet_feed")
    words = feed.select(*keep, F.explode(word_tokens("text")).alias("word"))
    return words.where(~F.col("word").isin(stop))


def feed_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every non-stop word over all feed posts."""
    return count_words(_feed_words(spark, root))


def top_feed_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest non-stop feed words, ranked, with their shares."""
    top = top_k(feed_word_counts(spark, root), TOP_K, rank_col="rank")
    return with_shares(top).select(F.col("rank").cast("int").alias("rank"), "word", "n", "pct")


def top_english_document_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest non-stop words of the English documents, with shares."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    docs = load_table(spark, root, "documents").where(F.col("lang") == "en")
    words = docs.select(F.explode(word_tokens("text")).alias("word")).where(~F.col("word").isin(stop))
    return with_shares(top_k(count_words(words), TOP_K)).select("word", "n", "pct")


def with_score_tokens(spark: SparkSession, root: str, df: DataFrame, text: str) -> DataFrame:
    """Add ``_tokens``, the tokens of column ``text`` that the fixed models weigh."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    return df.withColumn("_tokens", drop_words(emphasis_tokens(text, null_as_empty=True), stop))


def load_weights(spark: SparkSession, root: str, weights: str | None = None) -> DataFrame:
    """The fixed models' weights: those published at ``weights``, or the table ``term_weights``."""
    return spark.read.parquet(weights).select("model", "term", "weight") if weights else load_table(spark, root, "term_weights")


def score_feed_rows(spark: SparkSession, root: str, weights: str | None = None) -> DataFrame:
    """Every feed row scored by every fixed model: model, msg_id, text, margin, prediction."""
    feed = with_score_tokens(spark, root, load_table(spark, root, "tweet_feed"), "text")
    return score_with_term_weights(feed, "_tokens", load_weights(spark, root, weights), keep=["msg_id", "text"])


def append_to_logs(scored: DataFrame, log_root: str) -> None:
    """Append ``text, prediction`` to the CSV log of each row's ``model``, below ``<log_root>/model=<name>/``.

    All rows are stamped with one processing time.
    """
    scored.select(F.current_timestamp().alias("scored_at"), "text", "prediction", "model").write.mode("append").partitionBy(
        "model").options(**LOG_CSV_OPTIONS).csv(log_root)


def score_feed_batch(spark: SparkSession, root: str, log_root: str | None = None, weights: str | None = None) -> DataFrame:
    """Score the whole feed with each fixed model and append to its CSV log.

    ``weights`` is the path of a published weight table, such as ``publish_model_weights``
    returns, to use in place of ``term_weights``. The scored rows are returned.
    """
    scored = score_feed_rows(spark, root, weights)
    append_to_logs(scored, log_root or scratch_path(spark, "scored_log"))
    # Scoring is deterministic and narrow, so the returned rows are the
    # logged ones without keeping a copy.
    return scored


def document_log_roundtrip(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """Log every document as each fixed model scores it, and return the logs' records as read back.

    Documents hold line breaks, so a record may span many lines of its file.
    """
    log_root = log_root or scratch_path(spark, "document_log")
    documents = with_score_tokens(spark, root, load_table(spark, root, "documents"), "text")
    append_to_logs(score_with_term_weights(documents, "_tokens", load_table(spark, root, "term_weights"), keep=["text"]), log_root)
    model = F.url_decode(F.replace(F.regexp_extract("file", "^model=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    return read_log_csv(spark, log_root, file="file").select(model.alias("model"), "scored_at", "text", "prediction")


def author_positive_share(spark: SparkSession, root: str) -> DataFrame:
    """Per author, distinct posts and how many the fixed svc model scores positive."""
    # Copies are exact, so scoring before deduplicating gives the same
    # prediction per message, and only the narrow (msg_id, author,
    # prediction) rows are shuffled to drop the copies, not the text.
    feed = load_table(spark, root, "tweet_feed")
    scored = score_with_term_weights(
        with_score_tokens(spark, root, feed, "text"), "_tokens", load_table(spark, root, "term_weights"),
        keep=["msg_id", "author"], names=["svc"],
    ).select("msg_id", "author", "prediction").dropDuplicates(["msg_id"])
    agg = scored.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    )
    return agg.withColumn("share", (F.col("n_positive") / F.col("n_posts")).cast("double"))


def fixed_model_accuracy_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each fixed model on each labelled review corpus."""
    rows = with_score_tokens(spark, root, valid_sentences(spark, root), "text")
    scored = score_with_term_weights(rows, "_tokens", load_table(spark, root, "term_weights"), keep=["corpus", "label"])
    agg = scored.groupBy("model", "corpus").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("n_correct"),
    )
    return agg.withColumn("accuracy", (F.col("n_correct") / F.col("n")).cast("double"))


def margin_auc_on_training_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each fixed model's margin on the labelled posts."""
    posts, _ = labelled_posts(load_table(spark, root, "tweet_labels"))
    rows = with_score_tokens(spark, root, posts, "text")
    scored = score_with_term_weights(rows, "_tokens", load_table(spark, root, "term_weights"), keep=["label"])
    auc = exact_auc(scored, score="margin", label="label", by=["model"])
    # Without labelled posts a model still gets its row.
    models = load_table(spark, root, "term_weights").select("model").distinct()
    none = F.lit(0).cast("long")
    return models.join(auc, "model", "left").select(
        "model", F.coalesce("n_pos", none).alias("n_pos"), F.coalesce("n_neg", none).alias("n_neg"), "auc")


def feed_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of neighbouring non-stop words in the feed, with how far its count exceeds chance."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    posts = load_table(spark, root, "tweet_feed").select("msg_id", "text").dropDuplicates(["msg_id"])
    pairs = posts.select(F.inline(word_pairs("text")))
    return score_pairs(pairs.where(~F.col("first_word").isin(stop) & ~F.col("second_word").isin(stop)))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter feed words (share >= 1%) with sketch-estimated counts."""
    return heavy_hitters(_feed_words(spark, root), "word", min_share=0.01, slack=0.001)


def approx_distinct_terms(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-stop words per UTC day of arrival (HyperLogLog++)."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    feed = load_table(spark, root, "tweet_feed")
    words = feed.select(utc_date("received_at").alias("day"), F.explode_outer(word_tokens("text")).alias("word"))
    kept = F.when(~F.col("word").isin(stop), F.col("word"))
    return approx_distinct(words, kept, by=["day"], rsd=0.01)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows rejected by each input validation, per table and first failing reason."""
    _, bad_sentences = labelled_sentences(load_table(spark, root, "review_sentences"))
    _, bad_posts = labelled_posts(load_table(spark, root, "tweet_labels"))
    # The log is parsed once: only the narrow (line id, reason) projection is
    # written, then read for both the reject counts and the known line ids.
    tagged_path = scratch_path(spark, "log_line_checks")
    tag_lines(load_table(spark, root, "scored_lines")).write.parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    log = tagged.where(F.col("reason").isNull()).select("part_file", "line_no")
    bad_lines = tagged.where(F.col("reason").isNotNull())
    answers, bad_answers = valid_answers(load_table(spark, root, "reviews"))
    # Answers are counted per line before the anti join, so a line with a
    # huge number of answers ships one row, not all of them. Line ids take far less room on
    # disk than in memory, so Spark is told to sort them rather than to hold them all in each task.
    per_line = answers.groupBy("part_file", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    unknown = (
        per_line.join(log.hint("merge"), ["part_file", "line_no"], "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n"))
        .select(F.lit("reviews").alias("source"), F.lit("unknown_line").alias("reason"), "n")
    )
    parts = [
        count_rejects(bad_sentences, "review_sentences"),
        count_rejects(bad_posts, "tweet_labels"),
        count_rejects(bad_lines, "scored_lines"),
        count_rejects(bad_answers, "reviews"),
        unknown,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)

def author_daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Per author and UTC arrival day: distinct posts and the svc positive share.

    Follows how each account's tone moves day by day. Posts are scored
    before copies are dropped, so only narrow rows are shuffled; the busiest
    account is summed inside each task before the shuffle.
    """
    feed = load_table(spark, root, "tweet_feed")
    scored = score_with_term_weights(
        with_score_tokens(spark, root, feed, "text"), "_tokens", load_table(spark, root, "term_weights"),
        keep=["msg_id", "received_at", "author"], names=["svc"],
    ).select("msg_id", "received_at", "author", "prediction").dropDuplicates(["msg_id"])
    agg = scored.groupBy("author", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    )
    return agg.withColumn("share", (F.col("n_positive") / F.col("n_posts")).cast("double"))


def topic_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day and hashtag or mention: distinct posts and the svc positive share.

    A topic counts once per post, in lower case. Mail addresses and character
    entities hold no topics.
    """
    topics = F.regexp_extract_all("text", F.lit(TOPIC), 0)
    feed = load_table(spark, root, "tweet_feed").withColumn("topics", F.array_distinct(F.transform(topics, F.lower)))
    scored = score_with_term_weights(
        with_score_tokens(spark, root, feed.where(F.col("text").rlike(TOPIC)), "text"), "_tokens",
        load_table(spark, root, "term_weights"), keep=["msg_id", "received_at", "topics"], names=["svc"],
    ).select("msg_id", utc_date("received_at").alias("day"), "topics", "prediction").dropDuplicates(["msg_id"])
    agg = scored.select("day", F.explode("topics").alias("topic"), "prediction").groupBy(
        "day", "topic").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    )
    return agg.withColumn("share", (F.col("n_positive") / F.col("n_posts")).cast("double"))


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "feed_word_counts",
    "top_feed_words",
    "top_english_document_words",
    "score_feed_batch",
    "document_log_roundtrip",
    "author_positive_share",
    "fixed_model_accuracy_by_corpus",
    "margin_auc_on_training_csv",
    "feed_phrases",
    "approx_top_words",
    "approx_distinct_terms",
    "quarantine_report",
    "author_daily_tone",
    "topic_sentiment",
)
