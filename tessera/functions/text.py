"""Splitting text into lines, tokens and characters with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it, for trimming user text.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(col: Column | str) -> Column:
    """Trim surrounding white space (tabs, line breaks and Unicode spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def split_lines(col: Column | str) -> Column:
    """Lines of a text: split at '\\n', dropping a '\\r' right before it.

    A single trailing line break adds no empty line; an empty text is one
    empty line.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, "\\r?\\n\\z", ""), "\\r?\\n", -1)


def split_tokens(col: Column | str, separators: str = " \t") -> Column:
    """Split on every single separator character, the way Java's String.split does.

    Inner empty tokens are kept, trailing empty tokens are dropped, and an
    empty string gives one empty token: ``'x  y x '`` gives x, '', y, x.
    """
    c = F.col(col) if isinstance(col, str) else col
    cls = "[" + "".join("\\t" if s == "\t" else s for s in separators) + "]"
    stripped = F.regexp_replace(c, cls + "+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, cls, -1)))


def field_count(col: Column | str, sep: str = "\t") -> Column:
    """Number of fields under Java split rules (inner empties count, trailing do not)."""
    return F.size(split_tokens(col, sep))


def split_items(col: Column | str, sep: str = ",") -> Column:
    """Items of a delimited list, each trimmed, empty items dropped, first-seen order."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(F.split(c, sep, -1), lambda x: strip_ws(x))
    return F.coalesce(F.array_distinct(F.filter(items, lambda x: x != "")),
                      F.array().cast("array<string>"))


def code_points(col: Column | str) -> Column:
    """Array of the Unicode code points of a string, each as a one-character string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)
