"""Reference SQL (DuckDB dialect) for the box conversions."""

ANNOTATION_CORNERS_SQL = """
SELECT ann_id, node_id, image_id, class_id, cx - w / 2.0 AS x1, cy - h / 2.0 AS y1,
       cx + w / 2.0 AS x2, cy + h / 2.0 AS y2
FROM annotations
"""
