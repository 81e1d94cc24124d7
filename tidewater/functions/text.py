"""Text-cleaning column expressions.

Every function maps a Column to a Column using built-in Spark expressions, so
the work stays inside whole-stage code generation. All of them return null
for null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not letters, numbers, punctuation or separators
# (Unicode categories L, N, P, Z): emoji, symbols, marks, controls.
NON_TEXT = r"[^\p{L}\p{N}\p{P}\p{Z}]"
# Square brackets and apostrophes of a Python list literal.
LIST_MARKS = "[]'"
# Field separator of a mention message.
FIELD_SEP = r"\|"
# A track id in a link: the run of ASCII letters and digits after /track/.
TRACK_ID = r"/track/([a-zA-Z0-9]+)"
# A hashtag: '#' and then Unicode letters, numbers or underscores.
HASHTAG = r"#([\p{L}\p{N}_]+)"
# Runs of ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of ASCII whitespace by one space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def strip_trailing_punct(c: Column | str) -> Column:
    """Remove one final period or comma (only at the very end of the text)."""
    return F.regexp_replace(_col(c), r"[.,]\z", "")


def strip_symbols(c: Column | str) -> Column:
    """Delete every character outside letters, numbers, punctuation and separators."""
    return F.regexp_replace(_col(c), NON_TEXT, "")


def strip_apostrophes(c: Column | str) -> Column:
    """Delete every apostrophe."""
    return F.translate(_col(c), "'", "")


def unwrap_bytes_literal(c: Column | str) -> Column:
    """Turn a Python bytes literal ``b'name'`` into ``name``; delete apostrophes.

    Plain names are left whole apart from apostrophe removal.
    """
    inner = F.regexp_replace(_col(c), r"(?s)\Ab'(.*)'\z", "$1")
    return strip_apostrophes(inner)


def flatten_list_literal(c: Column | str) -> Column:
    """``['a', 'b']`` becomes ``a, b``; ``[]`` becomes the empty string."""
    return F.translate(_col(c), LIST_MARKS, "")


def split_field(c: Column | str, index: int) -> Column:
    """The index-th pipe-separated field, counting from 0; null when absent."""
    return F.get(F.split(_col(c), FIELD_SEP), index)


def extract_track_id(c: Column | str) -> Column:
    """Track id after ``/track/``; the empty string when there is none."""
    return F.regexp_extract(_col(c), TRACK_ID, 1)


def decode_payload(c: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_payload(c: Column | str) -> Column:
    """True when the message bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(c).cast("string"))


def flatten_newlines(c: Column | str) -> Column:
    """Replace each line feed by a space."""
    return F.translate(_col(c), "\n", " ")


def extract_hashtags(c: Column | str) -> Column:
    """All hashtags written in the text, left to right, without the '#'."""
    return F.regexp_extract_all(_col(c), F.lit(HASHTAG), 1)


def pluck(c: Column | str, field: str) -> Column:
    """One field from each element of an array of structs."""
    return F.transform(_col(c), lambda e: e[field])


def tokenize(c: Column | str) -> Column:
    """Words of a text: split on whitespace runs, empty tokens dropped."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN), lambda w: w != "")


def clean_description(c: Column | str) -> Column:
    """Normalise a product description.

    In order: upper-case, strip spaces (not tabs) from both ends, collapse
    whitespace runs, drop one final period or comma. The order matters:
    ``'lamp .'`` keeps a final space and ``'lamp..'`` keeps one period.
    """
    return strip_trailing_punct(collapse_whitespace(F.trim(F.upper(_col(c)))))


def clean_tweet_text(c: Column | str) -> Column:
    """Line feeds become spaces, then symbols, marks and controls are deleted."""
    return strip_symbols(flatten_newlines(c))


def list_literal_items(c: Column | str) -> Column:
    """Items of a list literal such as ``['A', "B'C"]`` as an array, in order.

    Each item is the text between its enclosing quotes: single quotes, or
    double quotes when the item holds an apostrophe.
    """
    quoted = F.regexp_extract_all(_col(c), F.lit("'[^']*'|\"[^\"]*\""), 0)
    return F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))


def list_literal(items: Column | str) -> Column:
    """Write an array of strings as a Python list literal: ``['a', 'b']``."""
    quoted = F.transform(_col(items), lambda t: F.concat(F.lit("'"), t, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
