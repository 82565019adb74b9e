"""Jobs preparing labelled training text: loading, validation, split, tokens, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.text import drop_words, emphasis_tokens, word_tokens
from moodscope.operators.features import (
    VOCAB_SIZE, idf_table, term_counts, term_totals, tfidf_long as tfidf_rows, top_terms,
)
from moodscope.operators.ranking import global_row_number
from moodscope.operators.split import keyed_split
from moodscope.operators.validate import VALID_LABELS
from moodscope.plans.rejects import keep_rejects, rejected_posts, rejected_sentences
from moodscope.sources.labelled import labelled_posts, labelled_sentences, read_header_csv, read_review_corpora
from moodscope.sources.tables import load_table, scratch_path
from moodscope.sources.vocab import stop_word_list

# The three review corpora of the sentence training set.
CORPORA = ("shop", "diner", "cinema")


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct training label string with its count and frequency rank.

    idx is the 0-based rank by count, ties to the smaller string: the order
    a frequency-ordered label indexer assigns. Dirty data can hold any
    number of distinct label strings, so they are ranked with a distributed
    row number rather than on one task.
    """
    labels = load_table(spark, root, "tweet_labels").where(F.col("sentiment").isNotNull())
    counts = labels.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("sentiment").asc()], "_rank")
    return ranked.select("sentiment", "n", (F.col("_rank") - 1).cast("double").alias("idx"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (corpus, label string) with a flag for valid labels."""
    rs = load_table(spark, root, "review_sentences")
    return rs.groupBy("corpus", "sentiment").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "valid", F.coalesce(F.col("sentiment").isin(*VALID_LABELS), F.lit(False))
    )


def valid_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Valid labelled sentences: corpus, line_no, text, label."""
    good, _ = labelled_sentences(load_table(spark, root, "review_sentences"))
    return good.select("corpus", "line_no", "text", "label")


def load_labelled_sentences(spark: SparkSession, root: str, rejected: str | None = None,
                            files: str | None = None) -> DataFrame:
    """The review corpora as typed training rows.

    Reads the table ``review_sentences``, or the tab-separated files below ``files``.
    Rows with a bad label or null text are kept in the folder ``rejected``.
    """
    sentences = read_review_corpora(spark, files) if files else load_table(spark, root, "review_sentences")
    keep_rejects(rejected_sentences(sentences), rejected)
    good, _ = labelled_sentences(sentences)
    return good.select("corpus", "line_no", "text", "label")


def load_tweet_training_csv(spark: SparkSession, root: str, rejected: str | None = None,
                            files: str | None = None) -> DataFrame:
    """The labelled posts normalised to ``item_id, text, label`` and validated.

    Reads the table ``tweet_labels``, or the header CSV at ``files``.
    Rows with a bad label or null text are kept in the folder ``rejected``.
    """
    posts = read_header_csv(spark, files) if files else load_table(spark, root, "tweet_labels")
    keep_rejects(rejected_posts(posts), rejected)
    good, _ = labelled_posts(posts)
    return good


def union_sentence_corpora(spark: SparkSession, root: str) -> DataFrame:
    """The three corpora as one ``text, sentiment`` set, every row kept.

    One scan with a corpus filter rather than three scans unioned.
    """
    rs = load_table(spark, root, "review_sentences")
    return rs.where(F.col("corpus").isin(*CORPORA)).select("text", "sentiment")


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Valid sentences with ``split``: md5 bucket of the text, 80% train."""
    return keyed_split(valid_sentences(spark, root), "text")


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Valid sentences split about 80/20 by a hash of the text."""
    return split_sentences(spark, root).select("corpus", "line_no", "text", "label", "split")


def sentence_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Emphasis tokens of each sentence, before and after stop-word removal."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    rs = load_table(spark, root, "review_sentences").where(F.col("text").isNotNull())
    words = emphasis_tokens("text")
    return rs.select("corpus", "line_no", words.alias("words"), drop_words(words, stop).alias("filtered"))


def tweet_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Plain word tokens of each labelled post, stop words kept."""
    tl = load_table(spark, root, "tweet_labels").where(F.col("sentiment_text").isNotNull())
    return tl.select("item_id", word_tokens("sentiment_text").alias("tokens"))


def _filtered_split(spark: SparkSession, root: str) -> DataFrame:
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    return split_sentences(spark, root).withColumn("filtered", drop_words(emphasis_tokens("text"), stop))


def training_vocabulary(spark: SparkSession, root: str, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` commonest filtered tokens of the training split: idx, term, n."""
    train = _filtered_split(spark, root).where(F.col("split") == "train")
    return top_terms(term_counts(train, "filtered"), size)


def _training_idf(spark: SparkSession, split: DataFrame) -> DataFrame:
    """IDF of the training split's vocabulary; its sentences are tokenised once."""
    train, path = split.where(F.col("split") == "train"), scratch_path(spark, "term_totals")
    term_totals(train, "filtered").write.parquet(path)
    totals = spark.read.parquet(path)
    return idf_table(top_terms(totals), totals.select("term", "df"), train.count())


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """IDF of each vocabulary term over the training split (0 below df 5)."""
    return _training_idf(spark, _filtered_split(spark, root))


def tfidf_long(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of every sentence and vocabulary term it contains, in long form."""
    split = _filtered_split(spark, root)
    return tfidf_rows(split, "filtered", _training_idf(spark, split), ["corpus", "line_no", "split"])


def corpus_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Valid training texts found in more than one corpus or with both labels.

    Such texts leak between corpora or contradict themselves; listing them
    before the split lets a data team decide whether to drop or relabel.
    One row per text: rows, corpora, positive and negative rows.
    """
    rows = valid_sentences(spark, root)
    per_text = rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("corpus").alias("n_corpora"),
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
    )
    return per_text.where((F.col("n_corpora") > 1) | ((F.col("n_pos") > 0) & (F.col("n_neg") > 0)))


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "label_index",
    "class_balance",
    "load_labelled_sentences",
    "load_tweet_training_csv",
    "union_sentence_corpora",
    "keyed_train_test_split",
    "sentence_tokens",
    "tweet_tokens",
    "training_vocabulary",
    "idf_weights",
    "tfidf_long",
    "corpus_overlap",
)
