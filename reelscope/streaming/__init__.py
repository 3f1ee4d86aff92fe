"""Structured Streaming jobs: deliveries and batches are upserted as they
land, derived tables kept current, exports run per arrival, winner alerts
raised once per post.

Every job reads a landing folder with the file source (one file per trigger,
in arrival order), and does its work in ``foreachBatch`` against a
:class:`~reelscope.plans.store.TableStore`.  Progress lives in the query's
checkpoint folder; each batch also commits a marker under its batch id, so a
batch replayed after a crash is recognised and skipped.  No watermark is
set: backfilled days are always accepted.
"""
