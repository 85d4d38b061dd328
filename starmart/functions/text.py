"""Text handling that follows the source database's comparison rules.

The source compares text case-insensitively and ignores trailing spaces. Files
hold text as written, so comparisons and join keys go through ``ci_key``,
while business keys are trimmed and upper-cased once on ingest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def business_key(c: Column | str) -> Column:
    """Text business key as stored in the warehouse: trimmed and upper-cased."""
    return F.upper(F.trim(_c(c)))


def ci_key(c: Column | str) -> Column:
    """Comparison form of text: case folded, trailing spaces ignored."""
    return F.upper(F.rtrim(_c(c)))


def is_blank(c: Column | str) -> Column:
    """Null, empty or only spaces."""
    return F.nullif(F.trim(_c(c)), F.lit("")).isNull()


def ci_equal_or_both_empty(a: Column, b: Column) -> Column:
    """Equality where null equals the empty string, ignoring case and trailing spaces."""
    return ci_key(F.coalesce(a, F.lit(""))) == ci_key(F.coalesce(b, F.lit("")))
