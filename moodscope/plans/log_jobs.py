"""Jobs over the scored CSV log (the ``scored_lines`` table of raw lines).

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the input tables. Jobs that also write files put them in a
fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions.csvline import parse_log_line
from moodscope.functions.text import compat_log_tokens, word_tokens
from moodscope.functions.timeutil import floor_minutes, millis_between, utc_hour
from moodscope.operators.reviews import attach_answers, latest_answers, valid_answers
from moodscope.operators.words import count_words, top_k, with_shares
from moodscope.plans.rejects import keep_rejects, rejected_lines
from moodscope.sources.scored_log import LOG_COLUMNS, parse_scored_lines, read_lines, read_log_lines
from moodscope.sources.tables import load_table, scratch_path
from moodscope.sources.vocab import stop_word_list
from moodscope.sources.word_count_files import read_word_count_lines, write_word_count_lines
from moodscope.sources.annotated import read_annotated, write_annotated
from moodscope.sources.scored_log import MERGED_LOG_SCHEMA, read_log_csv, write_log_csv
from moodscope.operators.compaction import compact_new_parts, read_compacted

TOP_K = 10


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed log rows: sink, part_file, line_no, scored_at, text, prediction."""
    good, _ = parse_scored_lines(load_table(spark, root, "scored_lines"))
    return good


def attached_log(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed log rows with each line's latest valid human answer."""
    answers, _ = valid_answers(load_table(spark, root, "reviews"))
    return attach_answers(parsed_log(spark, root), latest_answers(answers))


def parse_scored_log(spark: SparkSession, root: str, rejected: str | None = None, files: str | None = None) -> DataFrame:
    """Typed rows of every well-formed log line, keyed by (part_file, line_no).

    Reads the table ``scored_lines``, or all part files below ``files``. Malformed and
    empty lines are kept in the folder ``rejected``.
    """
    lines = read_log_lines(spark, files) if files else load_table(spark, root, "scored_lines")
    keep_rejects(rejected_lines(lines), rejected)
    good, _ = parse_scored_lines(lines)
    return good


def log_rows_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Load guard: per sink, all / empty / well-formed / malformed line counts."""
    # Each line is checked once in a projection; the counts read the flag.
    lines = load_table(spark, root, "scored_lines")
    tagged = lines.select("sink", "line", parse_log_line("line").isNotNull().alias("_ok"))
    empty = F.col("line") == ""
    return tagged.groupBy("sink").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(empty).alias("n_empty"),
        F.count_if(F.col("_ok")).alias("n_well_formed"),
        F.count_if(~empty & ~F.col("_ok")).alias("n_malformed"),
    )


def log_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Stream volume: rows, part files and positives per (sink, batch stamp)."""
    return parsed_log(spark, root).groupBy("sink", "scored_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("part_file").alias("n_files"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    )


def batch_stamp_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, its 20-minute trigger mark and how late it was stamped."""
    batches = parsed_log(spark, root).select("sink", "scored_at").distinct()
    mark = floor_minutes("scored_at", 20)
    return batches.select(
        "sink", "scored_at", mark.alias("mark"), millis_between("scored_at", mark).alias("lag_ms")
    )


def hourly_positive_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of positive predictions per sink and UTC hour."""
    agg = (
        parsed_log(spark, root)
        .groupBy("sink", utc_hour("scored_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        )
    )
    return agg.withColumn("share", (F.col("n_positive") / F.col("n")).cast("double"))


def preview_first_predictions(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` logged predictions of each sink in time order.

    Batches are counted first, so only the rows of the batches that hold a sink's
    first ``n`` meet in one task.
    """
    log = parsed_log(spark, root)
    before = Window.partitionBy("sink").orderBy("scored_at").rowsBetween(Window.unboundedPreceding, -1)
    early = log.groupBy("sink", "scored_at").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_before") < n)
    w = Window.partitionBy("sink").orderBy("scored_at", "part_file", "line_no")
    return (
        log.join(early.select("sink", "scored_at"), ["sink", "scored_at"], "left_semi")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(*LOG_COLUMNS)
    )


def annotation_queue(log: DataFrame) -> DataFrame:
    """Rows to review: the line id, the logged row and an empty ``ours``."""
    return log.select(
        "part_file", "line_no", "sink", "scored_at", "text", "prediction",
        F.lit(None).cast("int").alias("ours"),
    )


def build_annotation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Write the review queue as a header CSV (before any answer is joined).

    Returns the queue as written and read back, so the row id survives.
    """
    path = scratch_path(spark, "annotation_queue")
    write_annotated(annotation_queue(parsed_log(spark, root)), path)
    good, _ = read_annotated(spark, path, with_sink=True)
    return good.select("part_file", "line_no", "sink", "scored_at", "text", "prediction", "ours")


def attach_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed log row with its latest valid human answer or null."""
    return attached_log(spark, root).select(*LOG_COLUMNS, "ours")


def annotated_log_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviewed log as header CSV, read it back by column name.

    Rows whose prediction reads back as null (shifted columns) are rejected.
    """
    path = scratch_path(spark, "annotated_log")
    annotated = attached_log(spark, root).select(
        "part_file", "line_no", "scored_at", "text", "prediction", "ours"
    )
    write_annotated(annotated, path)
    good, _ = read_annotated(spark, path)
    return good


def merge_log_parts(spark: SparkSession, root: str, n_files: int = 1, rejected: str | None = None) -> DataFrame:
    """Consolidate every well-formed line into one typed CSV file.

    The merged file keeps the line id and sink; it is read back with the
    same options and returned, so a lossy round trip shows up as a diff.
    One file means one writer task; for a large log pass ``n_files`` > 1
    (the rows are spread by a shuffle, not a narrow coalesce, so parsing
    stays parallel) or keep the compacted parquet table instead. Malformed and
    empty lines are kept in the folder ``rejected``.
    """
    path = scratch_path(spark, "merged_log")
    log = parse_scored_log(spark, root, rejected)
    write_log_csv(log.select(*LOG_COLUMNS), path, mode="errorifexists", n_files=n_files)
    return read_log_csv(spark, path, MERGED_LOG_SCHEMA)


def incremental_log_compaction(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Fold the log's part files into one typed table, each line exactly once.

    Only part files not yet recorded in the table's manifest are parsed and
    added, so running again with no new files changes nothing. ``table`` defaults to a
    fresh folder below the shared checkpoint folder; pass a fixed path to keep folding into the
    same table as new files arrive. Malformed and empty lines stay in the table too,
    where ``operators.compaction.read_rejected`` finds them.
    """
    table = table or scratch_path(spark, "compacted_log")
    compact_new_parts(spark, load_table(spark, root, "scored_lines"), table)
    return read_compacted(spark, table)


def log_tokens_compat(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every raw log line, cleaned in the raw-line compatibility mode."""
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    lines = load_table(spark, root, "scored_lines")
    return lines.select("part_file", "line_no", compat_log_tokens("line", stop).alias("tokens"))


def _compat_counts(spark: SparkSession, root: str, files: str | None = None) -> DataFrame:
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    lines = read_lines(spark, files) if files else load_table(spark, root, "scored_lines")
    words = lines.select("sink", F.explode(compat_log_tokens("line", stop)).alias("word"))
    return count_words(words, by=["sink"])


def log_word_counts_compat(spark: SparkSession, root: str, files: str | None = None) -> DataFrame:
    """Occurrences of every raw-line word per sink, case-sensitive.

    Reads the table ``scored_lines``, or all part files below ``files``.
    """
    return _compat_counts(spark, root, files)


def top_words_from_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest raw-line words per sink (ties to the smaller word)."""
    return top_k(_compat_counts(spark, root), TOP_K, by=["sink"]).select("sink", "word", "n")


def top_words_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Top ten raw-line words per sink, also written as ``(n,word)`` lines.

    Each sink gets its own folder of ranked lines (count descending); the
    write fails if the folder already exists.
    """
    base = scratch_path(spark, "top_words")
    write_word_count_lines(top_words_from_log_rows(spark, root), base)
    good, _ = read_word_count_lines(spark, base)
    return good.select("sink", "word", "n")


def parse_word_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the top words as ``(n,word)`` folders and parse every part file back."""
    top = top_words_from_log_rows(spark, root)
    base = scratch_path(spark, "top_words")
    write_word_count_lines(top, base)
    good, _ = read_word_count_lines(spark, base)
    return good.select("sink", "word", "n")


def top_word_shares(spark: SparkSession, root: str) -> DataFrame:
    """Pie-chart figures: each top log word's percentage of its sink's top ten."""
    return with_shares(parse_word_count_lines(spark, root), by=["sink"])


def _clean_log_words(spark: SparkSession, root: str) -> DataFrame:
    stop = stop_word_list(load_table(spark, root, "stop_words"))
    log = parsed_log(spark, root)
    words = log.select("sink", "prediction", F.explode(word_tokens("text", null_as_empty=True)).alias("word"))
    return words.where(~F.col("word").isin(stop))


def top_words_from_log_default(spark: SparkSession, root: str) -> DataFrame:
    """Top ten clean non-stop words of the parsed log text per sink, with shares."""
    counts = count_words(_clean_log_words(spark, root), by=["sink"])
    return with_shares(top_k(counts, TOP_K, by=["sink"]), by=["sink"]).select("sink", "word", "n", "pct")


def top_log_words_by_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Top ten clean words per sink among positive and among negative rows."""
    counts = count_words(_clean_log_words(spark, root), by=["sink", "prediction"])
    return top_k(counts, TOP_K, by=["sink", "prediction"]).select("sink", "prediction", "word", "n")


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "parse_scored_log",
    "log_rows_per_model",
    "log_batch_sizes",
    "batch_stamp_lag",
    "hourly_positive_share",
    "preview_first_predictions",
    "build_annotation_queue",
    "attach_reviews",
    "annotated_log_roundtrip",
    "merge_log_parts",
    "incremental_log_compaction",
    "log_tokens_compat",
    "log_word_counts_compat",
    "top_words_from_log",
    "parse_word_count_lines",
    "top_word_shares",
    "top_words_from_log_default",
    "top_log_words_by_prediction",
)
