"""Parsing one line of the scored CSV log as Column expressions.

A log line is ``timestamp,text,prediction`` as Spark's CSV writer leaves
it: the text field is enclosed in double quotes when it holds a comma, a
quote, a backslash or outer spaces, and inside quotes ``\\"`` stands for a
quote and ``\\\\`` for a backslash. An empty unquoted text is a null, ``""``
is the empty string.

The parse is plain string functions plus two anchored regular expressions,
so it stays inside generated code; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col

# ISO-8601 with milliseconds and an offset, as the log writer stamps it.
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"
# The only predictions the log holds.
LOG_PREDICTIONS = ("0.0", "1.0")
# A quoted field: backslash escapes inside, nothing after the closing quote.
# Possessive loops keep the Java matcher iterative on long texts.
QUOTED_FIELD = r'(?s)^"[^"\\]*+(?:\\.[^"\\]*+)*+"$'
# An unquoted field: no comma, and not starting with a quote.
UNQUOTED_FIELD = r'^(?:[^,"][^,]*+)?$'
# One escape sequence inside a quoted field.
ESCAPE = r"(?s)\\(.)"
# Any field of a record, quoted or not.
FIELD = r'(?s)(?:^|,)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*+)'

# A record after its line break: line breaks inside quotes belong to it.
RECORD = r'(?s)\n((?:[^"\\\n]++|\\[^\n]?+|"(?:[^"\\]++|\\.)*+"?+)*+)'


def open_quotes(line: Column | str) -> Column:
    """Number of quotes in a line that begin or end a field; escaped ones do not count."""
    bare = F.regexp_replace(as_col(line), ESCAPE, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit('"'), F.lit("")))


def csv_records(text: Column | str, rest: Column, start: Column) -> Column:
    """The records of ``text``, lines of a CSV file, without the lines ``rest`` at its start and ``start`` at its end, where not null."""
    size = lambda lines: F.coalesce(F.octet_length(lines) + F.lit(1), F.lit(0))  # with a line break
    whole = F.substring(F.concat(F.lit("\n"), as_col(text)).cast("binary"), size(rest) + F.lit(1), size(as_col(text)) - size(rest) - size(start))
    return F.regexp_extract_all(whole.cast("string"), F.lit(RECORD), F.lit(1))


def csv_fields(record: Column | str) -> Column:
    """The fields of a record as strings: an empty one is null, a quoted one has its escapes undone."""
    def value(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
        return F.when(field.startswith('"'), F.regexp_replace(inner, ESCAPE, "$1")).when(field != "", field)

    return F.transform(F.regexp_extract_all(as_col(record), F.lit(FIELD), F.lit(1)), value)


def parse_log_line(line: Column | str) -> Column:
    """Parse a raw log line into ``struct(scored_at, text, prediction)``.

    The result is null when the line is not well-formed: empty, cut short,
    with shifted or extra fields, a bad time or a prediction other than
    ``0.0``/``1.0``. ``scored_at`` is the stamped instant.
    """
    c = as_col(line)
    first = F.substring_index(c, ",", 1)
    last = F.substring_index(c, ",", -1)
    n_first = F.length(first)
    n_last = F.length(last)
    n_mid = F.length(c) - n_first - n_last - F.lit(2)
    middle = F.substring(c, n_first + 2, n_mid)
    quoted = middle.rlike(QUOTED_FIELD)
    inner = F.substring(middle, F.lit(2), F.length(middle) - F.lit(2))
    text = (
        F.when(quoted, F.regexp_replace(inner, ESCAPE, "$1"))
        .when(middle == "", F.lit(None).cast("string"))
        .otherwise(middle)
    )
    scored_at = F.try_to_timestamp(first, F.lit(LOG_TIME_FORMAT))
    ok = (
        (n_mid >= 0)
        & first.rlike(LOG_TIME_PATTERN)
        & scored_at.isNotNull()
        & last.isin(*LOG_PREDICTIONS)
        & (quoted | middle.rlike(UNQUOTED_FIELD))
    )
    parsed = F.struct(
        scored_at.alias("scored_at"),
        text.alias("text"),
        last.try_cast("double").alias("prediction"),
    )
    return F.when(ok, parsed)
