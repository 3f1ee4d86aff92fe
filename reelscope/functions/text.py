"""Text helpers shared by cleaning, tags and filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Unicode white-space class; Spark's own trim() strips only spaces.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def utrim(c: Column) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def split_current_tags(c: Column) -> Column:
    """Split tag text at commas with the white space around them.

    Empty items and outer white space of the whole text are kept; NULL stays NULL.
    """
    return F.split(c, r"\s*,\s*", -1)


def tag_items(c: Column) -> Column:
    """Tag text as trimmed, non-empty items in their original order."""
    return F.filter(F.transform(F.split(c, ",", -1), utrim), lambda x: x != "")


def like_escape(term: str) -> str:
    """Escape the LIKE escape character; % and _ stay wildcards."""
    return term.replace("\\", "\\\\")
