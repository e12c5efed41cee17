"""Reference SQL (DuckDB dialect) for the ingestion jobs: each key once, with its UTC date and reason."""

DETECTION_INGEST_SQL = """
SELECT DISTINCT det_id, frame_seq, site_id, device_id, ts, CAST(ts AS DATE) AS date, roi_id, class_id,
       label_type, confidence, keypoints, box_x1, box_y1, box_x2, box_y2,
       CASE WHEN ts IS NULL THEN 'null_ts' END AS reason
FROM detections
"""

FRAME_INGEST_SQL = """
SELECT DISTINCT frame_seq, site_id, device_id, ts, CAST(ts AS DATE) AS date, width, height,
       pixels IS NOT NULL AS has_pixels, CASE WHEN ts IS NULL THEN 'null_ts' END AS reason
FROM frames
"""
