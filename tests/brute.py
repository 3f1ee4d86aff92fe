"""Plain-Python statements of the cleaning rules, used as a test oracle.

They restate the rules row by row, independently of the Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import math
import re

_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20))


def utrim(s: str) -> str:
    return s.strip(_WS)


def clean_date(cell):
    if cell is None:
        return None
    s = utrim(utrim(cell)[:10])
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    try:
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        m = re.fullmatch(r"([0-9]+)/([0-9]+)/([0-9]{4})", s)
        if m:
            a, b, y = int(m[1]), int(m[2]), int(m[3])
            if a > 12:
                return dt.date(y, b, a)
            if b > 12:
                return dt.date(y, a, b)
            return dt.date(y, b, a)
    except ValueError:
        return None
    return None


_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def clean_metric(cell, profile):
    if cell is None:
        return None
    if profile == "history":
        t = utrim(cell)
        if not re.fullmatch(_NUM, t):
            return None
        x = float(t)
    else:
        m = re.match(r"[" + re.escape(_WS) + r"]*(" + _NUM + ")", cell)
        if not m:
            return None
        x = float(m[1])
    return x if math.isfinite(x) else None


def clean_integer(cell, profile):
    if cell is None:
        return None
    t = utrim(cell)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    x = clean_metric(cell, profile)
    if x is None or abs(x) >= 9.2e18:
        return None
    return int(x) if profile == "history" else math.floor(x + 0.5)


def clean_smallint(cell, profile):
    v = clean_integer(cell, profile)
    return v if v is not None and -32768 <= v <= 32767 else None


def clean_flag(cell):
    if cell is None:
        return None
    return utrim(cell).lower() not in ("", "0", "false")


def clean_text(cell):
    return None if cell is None or cell == "" else cell


def clean_handle(cell):
    if cell is None:
        return None
    t = utrim(cell)
    return t or None


def clean_post_id(cell):
    t = clean_handle(cell)
    return None if t is None or t.lower() == "none" else t


def clean_owner(cell, profile):
    if cell is None:
        return None
    t = utrim(cell)
    if profile == "daily":
        return None if t in ("", "-") else t
    return None if cell == "" or t == "-" else cell
