"""DataFrame operators: snapshots and as-of joins, histories and counts,
session dwell and ranking, map pivots, data-quality checks and sketches."""
