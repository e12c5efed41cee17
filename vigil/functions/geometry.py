"""Box, zone and keypoint expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keypoints with visibility below this are treated as not seen.
MIN_VISIBILITY = 0.001
# Pose rules need a full COCO skeleton.
SKELETON_POINTS = 17


def clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    """``value`` limited to ``[low, high]``."""
    low = low if isinstance(low, Column) else F.lit(low)
    high = high if isinstance(high, Column) else F.lit(high)
    return F.least(F.greatest(value, low), high)


def clamp_zone(x1: Column, x2: Column, y1: Column, y2: Column,
               width: Column, height: Column) -> dict[str, Column]:
    """Zone edges clamped to the frame; a missing near edge reads 0, a far one the size."""
    return {
        "x1": clamp(F.coalesce(x1, F.lit(0)), 0, width).cast("int"),
        "x2": clamp(F.coalesce(x2, width), 0, width).cast("int"),
        "y1": clamp(F.coalesce(y1, F.lit(0)), 0, height).cast("int"),
        "y2": clamp(F.coalesce(y2, height), 0, height).cast("int"),
    }


def box_centre(x1: str = "box_x1", y1: str = "box_y1", x2: str = "box_x2",
               y2: str = "box_y2") -> tuple[Column, Column]:
    """Box centre by true division."""
    return ((F.col(x1) + F.col(x2)) / F.lit(2.0), (F.col(y1) + F.col(y2)) / F.lit(2.0))


def keypoint(points: Column, index: int) -> Column:
    """Point ``index`` (0-based) of a keypoint list, null when absent."""
    return F.get(points, index)


def keypoint_distance(points: Column, a: int, b: int) -> Column:
    """Euclidean x, y distance between points ``a`` and ``b``; null when either is missing."""
    pa, pb = keypoint(points, a), keypoint(points, b)
    dx = F.get(pa, 0) - F.get(pb, 0)
    dy = F.get(pa, 1) - F.get(pb, 1)
    return F.sqrt(dx * dx + dy * dy)


def visible(point: Column) -> Column:
    """A point is usable when it has no visibility value or it is at least the minimum."""
    return F.when(F.size(point) > 2, F.get(point, 2) >= F.lit(MIN_VISIBILITY)).otherwise(F.lit(True))


def corners_from_centre(cx: Column, cy: Column, w: Column, h: Column) -> dict[str, Column]:
    """Centre and size to corner coordinates (no clamping)."""
    return {"x1": cx - w / 2.0, "y1": cy - h / 2.0, "x2": cx + w / 2.0, "y2": cy + h / 2.0}


def iou(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Intersection over union of two corner boxes."""
    iw = F.greatest(F.lit(0.0), F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"]))
    ih = F.greatest(F.lit(0.0), F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"]))
    inter = iw * ih
    area_a = (a["x2"] - a["x1"]) * (a["y2"] - a["y1"])
    area_b = (b["x2"] - b["x1"]) * (b["y2"] - b["y1"])
    union = area_a + area_b - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
