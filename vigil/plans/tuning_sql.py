"""Reference SQL (DuckDB dialect) for the training scan."""

TRAINING_SCAN_SQL = """
SELECT sample_id, node_id, [f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12, f13] AS features, label
FROM training
WHERE f01 IS NOT NULL AND f02 IS NOT NULL AND f03 IS NOT NULL AND f04 IS NOT NULL AND f05 IS NOT NULL
  AND f06 IS NOT NULL AND f07 IS NOT NULL AND f08 IS NOT NULL AND f09 IS NOT NULL AND f10 IS NOT NULL
  AND f11 IS NOT NULL AND f12 IS NOT NULL AND f13 IS NOT NULL
"""
