"""reelscope: find outlier posts in daily snapshots of social-media metrics, on Spark.

The library cleans and upserts raw deliveries (sheet exports, workbooks, JSON
batches) into a flat snapshot table, derives each post's latest state and each
account's current attributes and median, scores posts against absolute and
account-relative thresholds, answers the dashboard queries and exports
qualifying posts.  Every job is a DataFrame plan; Catalyst and AQE choose the
physical strategy.
"""

__version__ = "0.1.0"
