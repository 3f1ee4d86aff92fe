"""Scoring rules: multiplier, winner and outlier flags, winner rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.schemas import MULTIPLIER_FACTOR, WINNER_VIEWS


def multiplier_score(views: Column, median: Column) -> Column:
    """views / median to 2 places (half away from zero); NULL unless median > 0.

    The ratio is fixed to 15 decimals before rounding, so a double such as
    201/200 rounds to 1.01 as exact arithmetic would.
    """
    ratio = F.try_divide(views, median).try_cast("decimal(38,15)")
    return F.when(median > 0, F.round(ratio, 2).cast("decimal(38,2)"))


def is_winner(views: Column, threshold: float = WINNER_VIEWS) -> Column:
    return views >= F.lit(threshold)


def met_multiplier(
    views: Column,
    median: Column,
    threshold: float = WINNER_VIEWS,
    factor: float = MULTIPLIER_FACTOR,
) -> Column:
    """Winner, or a positive median and an *unrounded* ratio of at least ``factor``."""
    return is_winner(views, threshold) | ((median > 0) & (F.try_divide(views, median) >= F.lit(factor)))


def rate_pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole computed exactly, rounded half away from zero to 2 places."""
    exact = part.cast("decimal(18,0)") * F.lit(100) / whole.cast("decimal(18,0)")
    return F.round(exact, 2).cast("decimal(38,2)")
