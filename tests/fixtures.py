"""Small hand-built snapshot tables for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from reelscope.schemas import SNAPSHOT_SCHEMA


def D(m: int, d: int) -> dt.date:
    return dt.date(2026, m, d)


# seq, post_id, username, user_id, scrape_date, post_timestamp, views, verticals, model, transferred
GOLDEN = [
    (1, "p1", "a", 1, D(3, 1), D(2, 28), 900.0, "art", "m1", False),
    (2, "p1", "a", 1, D(3, 1), D(2, 28), 1000.0, "art", "m1", False),
    (3, "p1", "a", 1, D(3, 3), D(2, 28), 800.0, None, "m1", False),
    (4, "p2", "a", 1, D(3, 2), D(2, 28), 1000.0, "art, travel", "m1", False),
    (5, "p3", "a", 1, D(3, 1), D(2, 28), 2499.0, "art", "m1", False),
    (6, "p4", "b", 2, D(3, 1), D(2, 28), 100000.0, None, "m2", True),
    (7, "p4", "b", 2, D(3, 2), None, 110000.0, None, "m2", True),
    (8, "p4", "b", 2, D(3, 3), D(2, 28), 125000.0, None, "m2", False),
    (9, "p5", "b", 2, D(3, 3), D(2, 28), 100000.0, None, "m2", True),
    (10, "p6", "c", None, D(3, 1), D(2, 28), 0.0, None, "m1", False),
    (11, None, "a2", 1, D(3, 4), None, 0.0, None, "m3", False),
]


def golden_snapshots(spark):
    """The golden rows keyed and de-duplicated (seq 2 replaces seq 1)."""
    by_key = {}
    for seq, post, user, uid, day, pub, views, vert, model, sent in GOLDEN:
        key = f"{post}__{day}" if post else f"acct__{user}__{day}"
        by_key[key] = dict(
            id=f"id-{seq}", row_key=key, post_url=f"https://example.com/{post}", post_id=post, post_timestamp=pub,
            content_type="Reel", caption=None, verticals=vert, comments=1.0, likes=2.0, views=views,
            scrape_date=day, username=user, model_stage_name=model, x_score=None, followers=10.0,
            employee="e1", tracking_link=None, acc_no=1, trial=None, is_shared_to_feed=None, user_id=uid,
            talent_manager="tm1", team="t1", transferred=sent, created_at=dt.datetime(2026, 3, 5, 8, 0),
        )
    rows = [tuple(r[f.name] for f in SNAPSHOT_SCHEMA.fields) for r in by_key.values()]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
