"""Column lists and types of the stored snapshot table and the raw layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 payload fields every source delivers for one snapshot, in table order.
PAYLOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("post_url", T.StringType()),
    ("post_id", T.StringType()),
    ("post_timestamp", T.DateType()),
    ("content_type", T.StringType()),
    ("caption", T.StringType()),
    ("verticals", T.StringType()),
    ("comments", T.DoubleType()),
    ("likes", T.DoubleType()),
    ("views", T.DoubleType()),
    ("scrape_date", T.DateType()),
    ("username", T.StringType()),
    ("model_stage_name", T.StringType()),
    ("x_score", T.DoubleType()),
    ("followers", T.DoubleType()),
    ("employee", T.StringType()),
    ("tracking_link", T.StringType()),
    ("acc_no", T.ShortType()),
    ("trial", T.StringType()),
    ("is_shared_to_feed", T.BooleanType()),
    ("user_id", T.LongType()),
    ("talent_manager", T.StringType()),
    ("team", T.StringType()),
]
PAYLOAD_COLUMNS = [name for name, _ in PAYLOAD_FIELDS]

# The stored snapshot table: row id, upsert key, payload, export flag, load time.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = (
    [("id", T.StringType()), ("row_key", T.StringType())]
    + PAYLOAD_FIELDS
    + [("transferred", T.BooleanType()), ("created_at", T.TimestampType())]
)
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

# Latest row per post: every stored column except created_at, plus the last gain.
POST_LATEST_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "created_at"] + ["views_gained"]

# Columns an older table version may still carry; the migration drops them.
LEGACY_COLUMNS = [
    "model_code",
    "views_gained",
    "datetrackinglink",
    "thumbnail",
    "curr_vert",
    "curr_user",
    "curr_model",
    "curr_tm",
]

TEXT_FIELDS = [n for n, t in PAYLOAD_FIELDS if isinstance(t, T.StringType)]
METRIC_FIELDS = ["comments", "likes", "views", "x_score", "followers"]
DATE_FIELDS = ["post_timestamp", "scrape_date"]
INTEGER_FIELDS = ["acc_no", "user_id"]

# Zero-based cell positions of the 22 payload fields in the two raw layouts.
# History workbooks have 30 cells; daily sheet exports have 25.
HISTORY_LAYOUT: dict[str, int] = {
    "post_url": 0,
    "post_id": 1,
    "post_timestamp": 2,
    "content_type": 3,
    "caption": 4,
    "verticals": 5,
    "comments": 6,
    "likes": 7,
    "views": 8,
    "scrape_date": 9,
    "username": 10,
    "model_stage_name": 12,
    "x_score": 13,
    "followers": 14,
    "employee": 15,
    "tracking_link": 16,
    "acc_no": 17,
    "trial": 18,
    "is_shared_to_feed": 22,
    "user_id": 24,
    "talent_manager": 25,
    "team": 29,
}
DAILY_LAYOUT: dict[str, int] = {
    "post_url": 0,
    "post_id": 1,
    "post_timestamp": 2,
    "content_type": 3,
    "caption": 4,
    "verticals": 5,
    "comments": 6,
    "likes": 7,
    "views": 8,
    "scrape_date": 9,
    "username": 10,
    "model_stage_name": 12,
    "x_score": 13,
    "followers": 14,
    "employee": 15,
    "tracking_link": 16,
    "acc_no": 17,
    "trial": 18,
    "is_shared_to_feed": 20,
    "user_id": 22,
    "talent_manager": 23,
    "team": 24,
}
# All 25 daily cells by position, including the three the jobs ignore.
DAILY_CELLS = [
    "post_url", "post_id", "post_timestamp", "content_type", "caption", "verticals",
    "comments", "likes", "views", "scrape_date", "username", "model_code",
    "model_stage_name", "x_score", "followers", "employee", "tracking_link", "acc_no",
    "trial", "thumbnail", "is_shared_to_feed", "shortcode", "user_id", "talent_manager",
    "team",
]

# Thresholds of the scoring rules.
WINNER_VIEWS = 100_000.0
MULTIPLIER_FACTOR = 2.5
NOTABLE_VIEWS = 50_000.0
