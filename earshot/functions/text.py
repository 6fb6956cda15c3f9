"""Text expressions: artist patterns, title keys and track labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_pattern(text: str | Column, pattern: str) -> Column:
    """Unanchored, case-insensitive regex match with Unicode case folding.

    Null text never matches. The pattern uses Java regex syntax; a bad pattern
    fails the job when it runs.
    """
    return F.coalesce(_col(text).rlike("(?iu)" + pattern), F.lit(False))


def contains_text(text: str | Column, needle: str) -> Column:
    """Case-insensitive substring test with no regex meaning; null never matches."""
    return F.coalesce(
        F.contains(F.lower(_col(text)), F.lower(F.lit(needle))), F.lit(False)
    )


def strip_spaces(text: str | Column) -> Column:
    """Removes leading and trailing U+0020 spaces only."""
    return F.btrim(_col(text), F.lit(" "))


def title_key(text: str | Column) -> Column:
    """Search key of a title: spaces trimmed, then lower-cased, no normalisation."""
    return F.lower(strip_spaces(text))


def stem_id(path: str | Column) -> Column:
    """The file stem of a path, read as a listener id; null if not an integer."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    stem = F.regexp_replace(name, r"(.)\.[^.]*$", "$1")
    return F.when(stem.rlike(r"^[+-]?\d+$"), stem.try_cast("long"))
