"""Tokenizers and text cleaners as Column expressions.

All of them run inside the JVM (regular expressions and higher-order array
functions), so they stay within whole-stage code generation and need no
Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col, let

# Runs of these characters are the tokens the linear models see: ASCII
# letters, digits, underscore, and the emphasis marks ! and ?.
EMPHASIS_TOKEN = "[a-z0-9_!?]+"
# Runs of these are plain word tokens (the embedding network, word counts).
WORD_TOKEN = "[a-z0-9_]+"

# Characters the raw-log word count keeps: ASCII letters, digits 2 to 9,
# underscore and space. The digits 0 and 1 go so that the trailing 0.0 or
# 1.0 prediction disappears from each log line.
COMPAT_KEEP = "[^a-zA-Z2-9_ ]+"


def _tokens(text: Column | str, pattern: str, null_as_empty: bool) -> Column:
    c = as_col(text)
    if null_as_empty:
        c = F.coalesce(c, F.lit(""))
    return F.regexp_extract_all(F.lower(c), F.lit(pattern), 0)


def emphasis_tokens(text: Column | str, null_as_empty: bool = False) -> Column:
    """Lower-cased runs of ``[a-z0-9_!?]``, in order, repeats kept.

    ``great``, ``great!`` and ``great?`` are three tokens; ``isn't`` gives
    ``isn`` and ``t``. Null text gives null unless ``null_as_empty``.
    """
    return _tokens(text, EMPHASIS_TOKEN, null_as_empty)


def word_tokens(text: Column | str, null_as_empty: bool = False) -> Column:
    """Lower-cased runs of ``[a-z0-9_]``; every other character separates."""
    return _tokens(text, WORD_TOKEN, null_as_empty)


def drop_words(tokens: Column | str, words: Sequence[str]) -> Column:
    """Remove tokens equal to any of ``words``, keeping order and repeats.

    The membership test becomes a hash-set lookup (``InSet``) inside the
    lambda, so the cost per token does not grow with the list.
    """
    words = list(words)
    if not words:
        return as_col(tokens)
    return F.filter(as_col(tokens), lambda t: ~t.isin(words))


def strip_first_field(line: Column | str) -> Column:
    """Everything after the first comma; a line without a comma is kept."""
    c = as_col(line)
    return F.substring(c, F.instr(c, ",") + 1, F.lit(2**31 - 1))


def strip_symbols(text: Column | str) -> Column:
    """Delete everything but ASCII letters, digits 2-9, ``_`` and space."""
    return F.regexp_replace(as_col(text), COMPAT_KEEP, "")


def stop_word_pattern(words: Sequence[str]) -> str:
    """``\\b(w1|w2|...)\\W``: a stop word at a word start plus one non-word char.

    Words are escaped, so entries with regex characters match literally.
    """
    alternation = "|".join(re.sub(r"([^A-Za-z0-9_])", r"\\\1", w) for w in words)
    return r"\b(" + alternation + r")\W"


def strip_stop_words(text: Column | str, words: Sequence[str]) -> Column:
    """Delete case-sensitive stop words with the one non-word char after them.

    All non-overlapping matches are removed left to right in one pass, so a
    stop word at the very end of the text (with nothing after it) stays.
    """
    words = list(words)
    if not words:
        return as_col(text)
    return F.regexp_replace(as_col(text), stop_word_pattern(words), "")


def split_on_spaces(text: Column | str) -> Column:
    """Split on single spaces with Java ``String.split`` semantics.

    Leading and inner empty pieces stay, trailing ones go; an empty string
    gives one empty piece and a string of only spaces gives none.
    """
    def pieces(c: Column) -> Column:
        trimmed = F.rtrim(c)
        return (
            F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1))
        )

    return let(as_col(text), pieces)


def drop_stop_pieces(text: Column | str, words: Sequence[str]) -> Column:
    """``strip_stop_words`` for text of only ``[a-zA-Z0-9_ ]``, without a regex.

    In such text the only non-word character is the space, so a stop word
    that starts at a word boundary and is followed by a non-word character
    is exactly a whole space-separated piece, other than the last one, that
    equals a stop word. Dropping those pieces and re-joining gives the same
    string as the regular expression, with one hash-set test per piece.
    """
    words = list(words)
    c = as_col(text)
    if not words:
        return c
    def keep(pieces: Column) -> Column:
        # The last piece is kept whatever it is.
        head = F.filter(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: ~p.isin(words))
        return F.array_join(F.concat(head, F.slice(pieces, -1, 1)), " ")

    return let(F.split(c, " ", -1), keep)


def compat_log_tokens(line: Column | str, stop_words: Sequence[str]) -> Column:
    """Tokens of a raw scored-log line in the raw-line compatibility mode.

    The mode counts words straight from CSV lines without parsing them:
    drop the timestamp field, strip symbols (and the digits 0 and 1, which
    removes the trailing prediction), delete case-sensitive stop words
    followed by a space, then split on single spaces. Counts made this way
    stay comparable with top-word lists produced from raw lines earlier.
    """
    cleaned = drop_stop_pieces(strip_symbols(strip_first_field(line)), stop_words)
    return split_on_spaces(cleaned)
