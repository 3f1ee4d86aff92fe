"""Jobs that write: imports, upserts, refreshes, exports and migrations."""
