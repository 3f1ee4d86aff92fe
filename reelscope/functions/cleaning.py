"""Cleaning rules for raw delivery cells, by importer profile.

Two importers feed the table.  The ``history`` profile (workbooks) and the
``daily`` profile (sheet exports) share most rules; they differ in how loosely
numbers are read, how fractional integers are rounded and whether the owner
cell is trimmed.  Every rule maps a text cell to a typed value or NULL, never
failing the job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.text import empty_to_null, utrim

HISTORY = "history"
DAILY = "daily"
PROFILES = (HISTORY, DAILY)

# A whole decimal number: sign, digits, optional fraction, optional exponent.
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE_DECIMAL = f"^{_DECIMAL}$"
_LEADING_DECIMAL = f"(?U)^\\s*({_DECIMAL})"
_DIGITS = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_SLASH_DATE = r"^([0-9]+)/([0-9]+)/([0-9]{4})$"

_DOUBLE_INF = float("inf")


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from integer parts, NULL for impossible calendar dates."""
    text = F.format_string("%04d-%d-%d", y, m, d)
    return F.try_to_date(text, "yyyy-M-d")


def clean_date(c: Column) -> Column:
    """ISO ``yyyy-M-d`` or slash ``a/b/yyyy`` from the first 10 characters.

    For slash dates ``a > 12`` means day-first, else ``b > 12`` means
    month-first, else day-first.  Two-digit years, stray characters and
    impossible dates give NULL.
    """
    s = utrim(F.substring(utrim(c), 1, 10))
    iso = _ymd(
        F.regexp_extract(s, _ISO_DATE, 1).try_cast("int"),
        F.regexp_extract(s, _ISO_DATE, 2).try_cast("int"),
        F.regexp_extract(s, _ISO_DATE, 3).try_cast("int"),
    )
    a = F.regexp_extract(s, _SLASH_DATE, 1).try_cast("long")
    b = F.regexp_extract(s, _SLASH_DATE, 2).try_cast("long")
    y = F.regexp_extract(s, _SLASH_DATE, 3).try_cast("int")
    day_first = _ymd(y, b, a)
    month_first = _ymd(y, a, b)
    slash = F.when((a <= 12) & (b > 12), month_first).otherwise(day_first)
    return (
        F.when(s.rlike(_ISO_DATE), iso)
        .when(s.rlike(_SLASH_DATE) & (a < 2**31) & (b < 2**31), slash)
    )


def _finite(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(_DOUBLE_INF)), x)


def clean_metric(c: Column, profile: str) -> Column:
    """A finite double, or NULL.

    history: the trimmed cell must be a whole decimal number.
    daily: the longest leading decimal number after leading white space
    (``'1,234'`` reads as 1, ``'12abc'`` as 12).
    """
    _check(profile)
    if profile == HISTORY:
        t = utrim(c)
        x = F.when(t.rlike(WHOLE_DECIMAL), t.try_cast("double"))
    else:
        lead = F.regexp_extract(c, _LEADING_DECIMAL, 1)
        x = F.when(lead != "", lead.try_cast("double"))
    return _finite(x)


def clean_views(c: Column, profile: str) -> Column:
    """Views are a metric whose missing value is 0."""
    return F.coalesce(clean_metric(c, profile), F.lit(0.0))


def clean_integer(c: Column, profile: str) -> Column:
    """A bigint: digit cells exactly, others via the metric rule.

    history truncates toward zero; daily rounds half up.
    """
    _check(profile)
    t = utrim(c)
    exact = t.try_cast("long")
    x = clean_metric(c, profile)
    in_range = F.abs(x) < F.lit(9.2e18)
    if profile == HISTORY:
        approx = F.when(in_range, x.try_cast("long"))
    else:
        approx = F.when(in_range, (F.floor(x) + (x - F.floor(x) >= F.lit(0.5)).cast("long")).try_cast("long"))
    return F.when(t.rlike(_DIGITS), exact).otherwise(approx)


def clean_smallint(c: Column, profile: str) -> Column:
    """As :func:`clean_integer`, NULL outside the smallint range."""
    v = clean_integer(c, profile)
    return F.when(v.between(-32768, 32767), v.cast("smallint"))


def clean_plain_text(c: Column) -> Column:
    """Empty text becomes NULL; everything else is kept exactly."""
    return empty_to_null(c)


def clean_trimmed_text(c: Column) -> Column:
    """Trimmed of Unicode white space, NULL when then empty (handles)."""
    return empty_to_null(utrim(c))


def clean_post_id(c: Column) -> Column:
    """Trimmed post id; empty or the placeholder ``none`` (any case) is NULL."""
    t = utrim(c)
    return F.when((t != "") & (F.lower(t) != "none"), t)


def clean_owner(c: Column, profile: str) -> Column:
    """Owner cell: ``-`` means none; the daily profile also trims it."""
    _check(profile)
    t = utrim(c)
    if profile == DAILY:
        return F.when((t != "") & (t != "-"), t)
    return F.when((c != "") & (t != "-"), c)


def clean_flag(c: Column) -> Column:
    """Three-valued flag: NULL stays NULL; empty, ``0`` and ``false`` are false."""
    t = F.lower(utrim(c))
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(~t.isin("", "0", "false"))
