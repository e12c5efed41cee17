"""Fuse a site's cameras into one status per anchor-camera moment.

The roster of a site is its cameras in the topology table; a site needs at
least three, including the anchor camera.  Every anchor row is matched, by
nearest timestamp within the tolerance, with a row of each other roster
camera; anchor rows missing any camera are dropped.  The matched rows' flags
are renamed ``{label}_{camera}`` and merged with the anchor's, and the global
rules decide the status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.asof import DEFAULT_TOLERANCE_US, nearest_asof
from vigil.operators.dims import checked_broadcast
from vigil.operators.rules import RuleSet
from vigil.session import materialize

ANCHOR_DEVICE = "cam1"
MIN_ROSTER = 3
ROW_KEY = ["frame_seq", "zone", "det_id"]


def site_rosters(topology: DataFrame, anchor: str = ANCHOR_DEVICE,
                 min_devices: int = MIN_ROSTER) -> DataFrame:
    """Per site, the sorted distinct cameras of its nodes, for sites that can be fused."""
    rosters = (topology.groupBy("site_id")
               .agg(F.array_sort(F.collect_set("device_id")).alias("roster")))
    return rosters.filter((F.size("roster") >= min_devices)
                          & F.array_contains("roster", F.lit(anchor)))


def sorted_map(m: F.Column) -> F.Column:
    """The same map with its entries in key order (stable output)."""
    return F.map_from_entries(F.array_sort(F.map_entries(m)))


def renamed_flags(flags: F.Column, device: F.Column) -> F.Column:
    return F.transform_keys(flags, lambda k, v: F.concat(k, F.lit("_"), device))


def merge_maps(maps: F.Column) -> F.Column:
    """Union of an array of maps with disjoint keys."""
    empty = F.create_map().cast("map<string,int>")
    return F.aggregate(maps, empty, lambda acc, m: F.map_concat(acc, m))


def fuse_sites(labelled: DataFrame, rosters: DataFrame, rules: RuleSet,
               anchor: str = ANCHOR_DEVICE, tolerance_us: int = DEFAULT_TOLERANCE_US) -> DataFrame:
    """Fused rows: site_id, frame_seq, zone, det_id, ts, flags, global_status; see ``fuse_with_sources``."""
    return fuse_with_sources(labelled, rosters, rules, anchor, tolerance_us).drop("roster", "sources")


def fuse_with_sources(labelled: DataFrame, rosters: DataFrame, rules: RuleSet,
                      anchor: str = ANCHOR_DEVICE, tolerance_us: int = DEFAULT_TOLERANCE_US) -> DataFrame:
    """Fused rows with their site's ``roster`` and ``sources``: the key and camera of each row matched to them."""
    dim = checked_broadcast(rosters.select("site_id", "roster"))
    # The labelled rows feed both sides of the join: store them once instead of computing them twice.
    rows = materialize(labelled.filter(F.col("ts").isNotNull()).join(dim, "site_id"))
    left = rows.filter(F.col("device_id") == anchor)
    right = rows.filter((F.col("device_id") != anchor)
                        & F.array_contains(F.col("roster"), F.col("device_id")))
    matches = nearest_asof(
        left.select("site_id", *ROW_KEY, "ts", "flags", "roster"),
        right.select("site_id", "device_id", *ROW_KEY, "ts", "flags"),
        by=["site_id"], left_key=ROW_KEY, right_group="device_id",
        right_order=ROW_KEY, right_payload=["flags"], tolerance_us=tolerance_us,
        left_carry=["ts", "flags", "roster"])
    per_anchor = (matches
                  .groupBy("site_id", "_b", *ROW_KEY)
                  .agg(F.first("ts").alias("ts"), F.first("flags").alias("anchor_flags"),
                       F.first("roster").alias("roster"),
                       F.count("*").alias("_peers"),
                       F.collect_list(renamed_flags(F.col("match.flags"), F.col("device_id")))
                       .alias("_peer_flags"),
                       F.collect_list(F.struct("device_id", *[F.col(f"match.{c}").alias(c) for c in ROW_KEY]))
                       .alias("sources")))
    complete = per_anchor.filter(F.col("_peers") == F.size("roster") - 1)
    flags = sorted_map(F.map_concat(renamed_flags(F.col("anchor_flags"), F.lit(anchor)),
                                    merge_maps(F.col("_peer_flags"))))
    fused = complete.select("site_id", *ROW_KEY, "ts", flags.alias("flags"), "roster", "sources")
    return fused.select("site_id", *ROW_KEY, "ts", "flags",
                        rules.status(F.col("flags"), F.col("roster")).alias("global_status"), "roster", "sources")
