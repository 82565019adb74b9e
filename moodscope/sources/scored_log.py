"""The scored CSV log: parsing its lines, and reading and writing its files.

The log is headerless ``timestamp,text,prediction`` CSV, appended by the
scoring jobs. Lines are identified by (part_file, line_no), which every
downstream join (human reviews, compaction) uses instead of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.csvline import LOG_TIME_FORMAT, csv_fields, csv_records, open_quotes, parse_log_line
from moodscope.operators.validate import first_failure, quarantine
from moodscope.sources.fs import url_path
from moodscope.sources.tables import scratch_path

# One option set for the log writer and reader, so what one writes the
# other reads back unchanged: backslash escapes, no trimming, null as an
# empty field and the empty string as "".
LOG_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "header": "false",
    "timestampFormat": LOG_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "mode": "PERMISSIVE",
}
RUN_BYTES = 256 << 10  # lines are kept in runs of about this size until records are cut from them
LOG_COLUMNS = ("sink", "part_file", "line_no", "scored_at", "text", "prediction")

LOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

# The consolidated log keeps the line id and the sink next to each row.
MERGED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("sink", T.StringType()),
        T.StructField("part_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *LOG_FILE_SCHEMA.fields,
    ]
)


def parse_scored_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed log rows from raw lines, and the quarantined lines.

    ``lines`` has ``sink, part_file, line_no, line``. Accepted rows have
    ``sink, part_file, line_no, scored_at, text, prediction``; rejected
    rows keep the raw line with ``reason`` ``empty_line`` or ``malformed``.
    """
    tagged = lines.withColumn("_p", parse_log_line("line"))
    good, bad = quarantine(
        tagged,
        [("empty_line", F.col("line") != ""), ("malformed", F.col("_p").isNotNull())],
    )
    good = good.select("sink", "part_file", "line_no", "_p.scored_at", "_p.text", "_p.prediction")
    return good, bad.drop("_p")


def tag_lines(lines: DataFrame) -> DataFrame:
    """``part_file, line_no, reason`` for every raw line (reason null when well-formed)."""
    checks = [("empty_line", F.col("line") != ""), ("malformed", parse_log_line("line").isNotNull())]
    return lines.select("part_file", "line_no", first_failure(checks).alias("reason"))


def _below(spark: SparkSession, root: str) -> Column:
    """The column ``_path`` of file addresses as plain paths below ``root``."""
    below = F.substring(F.regexp_replace("_path", r"^\w+:(//[^/]*)?", ""), len(url_path(spark, root)) + 2, 1 << 30)
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """``file, line_no, line`` of every file below ``root`` whose name matches ``pattern``.

    ``file`` is the path below ``root``. Line numbers are exact however large a
    file is. The lines are written once, in the order of the scan, beside a running
    number; a line's place in its split is the distance to the split's smallest
    number, and each split adds the line count of the file's earlier splits. The
    text itself is never shuffled to be numbered.
    """
    out_path = scratch_path(spark, "lines")
    spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"),
    ).write.parquet(out_path)
    lines = spark.read.schema("_path string, _block long, _seq long, line string").parquet(out_path)
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(splits, ["_path", "_block"]).select(
        _below(spark, root).alias("file"), (F.col("_seq") + F.col("_shift")).alias("line_no"), "line")


def join_lines(lines: DataFrame) -> DataFrame:
    """Runs of a split's neighbouring ``line`` values as one text each, joined in the task that reads them.

    ``lines`` has ``_path, _block, _odd, line`` as scanned; ``_odd`` is 1 if the line has an odd number of
    quotes, so that it opens or closes a quoted field. Each run has its place among the split's lines (``_line``), the
    number of odd lines before it in the split and in it (``_odd, _n_odd``), and these texts:

    - ``_text``: all its lines; null if none is odd.
    - ``_rest``: its lines up to the first odd one, which end a record if the run starts within it.
    - ``_start``: its lines from the last odd one, which begin a record if the run ends within it.
    """
    # Defined here, so that workers need not import this package.
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, n_lines, n_odd = None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            path, block, odd, line = batch.columns
            block, odd = block.to_numpy(), odd.to_numpy()
            size = pc.binary_length(line).to_numpy().cumsum(dtype="int64") // RUN_BYTES
            new = pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False) | (np.diff(block) != 0) | (np.diff(size) != 0)
            starts = np.flatnonzero(np.concatenate([[True], new]))
            text = lambda start, end: pc.binary_join(pa.ListArray.from_arrays(pa.array([start, end], pa.int32()), line), "\n")
            none = pa.nulls(1, line.type)
            places, texts = [], []
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
                if split != (split := (path[start].as_py(), int(block[start]))):
                    n_lines, n_odd = 0, 0
                at = start + np.flatnonzero(odd[start:end])
                places.append((*split, n_lines, n_odd, len(at)))
                texts.append((text(start, end), text(start, at[0] + 1), text(at[-1], end)) if len(at) else (none, text(start, end), none))
                n_lines, n_odd = n_lines + int(end - start), n_odd + len(at)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, zip(*places)), *map(pa.concat_arrays, zip(*texts))],
                ["_path", "_block", "_line", "_odd", "_n_odd", "_text", "_rest", "_start"])

    return lines.select("_path", "_block", "_odd", "line").mapInArrow(
        joined, "_path string, _block long, _line long, _odd long, _n_odd long, _text string, _rest string, _start string")


def read_records(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``file, record`` of every CSV file below ``root``: its lines, joined where a quoted field holds line breaks.

    A line goes on with the record before it if the quotes up to there are odd in number. They are
    counted within each split of a file, and every split is told how many lines with an odd number
    the earlier ones have. So a large file is read by many tasks.
    The lines are written once, in runs, and cut into records where they are read again; only
    the parts of records that cross the edge of a run are shuffled, and they are kept apart from the other text.
    Files are taken as they are, except that a file with an unclosed quote ends in one long record.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n").text(root)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                F.col("value").alias("line"), (open_quotes("value") % 2).alias("_odd")))
    if lines.where("_odd = 1").isEmpty():
        return lines.select(_below(spark, root).alias("file"), F.col("line").alias("record"))

    runs_path = scratch_path(spark, "records")
    join_lines(lines).write.parquet(runs_path)
    runs = spark.read.parquet(runs_path)

    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    splits = runs.groupBy("_path", "_block").agg(F.sum("_n_odd").alias("_all_odd")).select(
        "_path", "_block", F.coalesce(F.sum("_all_odd").over(earlier), F.lit(0)).alias("_earlier"))
    # An odd number of odd lines before a run, or up to its end, leaves a quote open there; it also numbers the record that goes on.
    placed = runs.join(F.broadcast(splits), ["_path", "_block"]).withColumn(  # or Spark may sort the texts to join them
        "_before", F.col("_earlier") + F.col("_odd")).withColumn("_after", F.col("_before") + F.col("_n_odd"))
    rest = F.when(F.col("_before") % 2 == 1, F.col("_rest"))
    start = F.when(F.col("_after") % 2 == 1, F.col("_start"))
    spread = placed.select("_path", "_block", "_line", F.inline(F.array(
        F.struct(F.col("_before").alias("_number"), rest.alias("_piece")), F.struct(F.col("_after").alias("_number"), start.alias("_piece"))))).where(
        F.col("_piece").isNotNull()).groupBy("_path", "_number").agg(
        F.sort_array(F.collect_list(F.struct("_block", "_line", "_piece"))).alias("_pieces")).select(
        "_path", F.array_join("_pieces._piece", "\n").alias("record"))
    whole = placed.select("_path", F.explode(csv_records(F.coalesce("_text", "_rest"), rest, start)).alias("record"))
    return whole.union(spread).select(_below(spark, root).alias("file"), "record")


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.csv`` part file below ``root``: sink, part_file, line_no, line.

    ``sink`` is the first folder below ``root`` and ``part_file`` the path below ``root``.
    """
    return read_numbered_lines(spark, root, "*.csv").select(
        F.split("file", "/")[0].alias("sink"), F.col("file").alias("part_file"), "line_no", "line")


def export_csv(df: DataFrame, path: str, n_files: int = 1, mode: str = "errorifexists",
               header: bool = False) -> None:
    """Write ``df`` as ``n_files`` CSV part files (one by default).

    Rows are spread by a shuffle rather than a narrow coalesce, so the work
    before the write stays parallel; only the final write has ``n_files``
    tasks.
    """
    df.repartition(n_files).write.mode(mode).options(**LOG_CSV_OPTIONS).option(
        "header", str(header).lower()
    ).csv(path)


def write_log_csv(df: DataFrame, path: str, mode: str = "append", n_files: int | None = None) -> None:
    """Write ``scored_at, text, prediction`` (or more columns) as log CSV."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).options(**LOG_CSV_OPTIONS).csv(path)


def read_log_csv(spark: SparkSession, root: str, schema: T.StructType = LOG_FILE_SCHEMA, file: str | None = None) -> DataFrame:
    """Read every ``*.csv`` file below ``root`` as ``write_log_csv`` leaves it.

    Texts come back unchanged, with all their line breaks and control characters. Null text (an
    empty field) and the empty string (``""``) stay apart. Fields that do not fit their
    type are null. ``file`` names a column for the file's path below ``root``.
    """
    rows = read_records(spark, root).select("file", csv_fields("record").alias("_fields"))

    def typed(at: int, field: T.StructField) -> Column:
        value = F.get("_fields", F.lit(at))
        if isinstance(field.dataType, T.TimestampType):
            return F.try_to_timestamp(value, F.lit(LOG_TIME_FORMAT)).alias(field.name)
        return value.try_cast(field.dataType).alias(field.name)

    return rows.select(*([F.col("file").alias(file)] if file else []), *(typed(at, f) for at, f in enumerate(schema.fields)))


def read_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``sink, line`` of every file below ``root``, for jobs that count words in raw lines."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    return lines.select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("line")).select(
        F.split(_below(spark, root), "/")[0].alias("sink"), "line")
