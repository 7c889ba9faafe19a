"""IPv4 addresses and course-page URLs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

_DOTTED = "^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\z"


def ip_number(col: Column | str) -> Column:
    """Big-endian number of a dotted IPv4 address, or NULL when it does not parse.

    The text is trimmed; it must be four dot-separated groups of one to three
    ASCII digits, each at most 255 (leading zeros allowed).
    """
    c = strip_ws(F.col(col) if isinstance(col, str) else col)
    parts = [F.regexp_extract(c, _DOTTED, i).cast("bigint") for i in range(1, 5)]
    ok = c.rlike(_DOTTED)
    for p in parts:
        ok = ok & (p <= 255)
    value = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
             + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(ok, value)


def pad_ip(col: Column | str) -> Column:
    """Left-pad each dot-separated part with zeros and keep its last three characters.

    Nothing is trimmed or validated, so '10.2.30.1234' becomes '010.002.030.234'
    and the padded text sorts like the address.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(c, "\\.", -1),
                        lambda x: F.substring(F.concat(F.lit("000"), x), -3, 3))
    return F.when(c.isNotNull(), F.array_join(parts, "."))


def url_course(col: Column | str) -> Column:
    """Text after the last '//' up to the first '.' after it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(F.substring_index(c, "//", -1), ".", 1)


def url_teacher(col: Column | str) -> Column:
    """Text after the last '/'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)
