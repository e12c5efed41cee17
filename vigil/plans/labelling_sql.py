"""Reference SQL (DuckDB dialect) for the labelling jobs.

Each constant is a standalone query over the input tables registered as views
under their own names.  They restate the jobs' results in plain SQL, with the
rules read from ``safety_rules`` as data, and the tests compare the Spark jobs
with them.  They are written for clarity, not for scale.
"""

# Per row and local rule: each condition's outcome (null when the rule lacks it).
_CHECK_COLUMNS = """
  SELECT r.*, lr.rule_id, lr.label AS rule_label,
    CASE WHEN lr.c.label_type IS NULL THEN NULL
         ELSE coalesce(r.label_type = lr.c.label_type, false) END AS label_ok,
    CASE WHEN lr.c.confidence_min IS NULL THEN NULL
         ELSE coalesce(r.confidence, 0) >= lr.c.confidence_min END AS confidence_ok,
    CASE WHEN lr.c.roi_rule IS NULL THEN NULL
         ELSE coalesce((r.box_x1 + r.box_x2) / 2.0 BETWEEN lr.c.roi_rule.x1 AND lr.c.roi_rule.x2
                   AND (r.box_y1 + r.box_y2) / 2.0 BETWEEN lr.c.roi_rule.y1 AND lr.c.roi_rule.y2, false)
    END AS zone_ok,
    CASE WHEN lr.c.pose_rule IS NULL THEN NULL
         ELSE sqrt(pow(r.keypoints[lr.c.pose_rule.ponto_a + 1][1] - r.keypoints[lr.c.pose_rule.ponto_b + 1][1], 2)
                 + pow(r.keypoints[lr.c.pose_rule.ponto_a + 1][2] - r.keypoints[lr.c.pose_rule.ponto_b + 1][2], 2))
    END AS distance,
    CASE WHEN lr.c.pose_rule IS NULL THEN NULL
         ELSE coalesce(len(r.keypoints) >= 17
              AND (len(r.keypoints[lr.c.pose_rule.ponto_a + 1]) <= 2
                   OR r.keypoints[lr.c.pose_rule.ponto_a + 1][3] >= 0.001)
              AND (len(r.keypoints[lr.c.pose_rule.ponto_b + 1]) <= 2
                   OR r.keypoints[lr.c.pose_rule.ponto_b + 1][3] >= 0.001)
              AND sqrt(pow(r.keypoints[lr.c.pose_rule.ponto_a + 1][1] - r.keypoints[lr.c.pose_rule.ponto_b + 1][1], 2)
                     + pow(r.keypoints[lr.c.pose_rule.ponto_a + 1][2] - r.keypoints[lr.c.pose_rule.ponto_b + 1][2], 2))
                  <= lr.c.pose_rule.max_dist, false)
    END AS pose_ok
"""


def _checks(source: str) -> str:
    return f"{_CHECK_COLUMNS}  FROM {source} r CROSS JOIN lr"


# Frames once per frame_seq, persons once per det_id.
_BASE = """
fr AS (SELECT DISTINCT frame_seq, site_id, device_id, ts, width, height FROM frames),
persons AS (
  SELECT DISTINCT det_id, frame_seq, site_id, device_id, ts, roi_id, label_type, confidence,
         keypoints, box_x1, box_y1, box_x2, box_y2
  FROM detections WHERE class_id = 0 AND keypoints IS NOT NULL),
up AS (SELECT site_id, device_id, upload_id, max(uploaded_at) AS uploaded_at FROM zones GROUP BY ALL),
pick AS (
  SELECT f.*, up.upload_id,
         row_number() OVER (PARTITION BY f.frame_seq ORDER BY up.uploaded_at DESC, up.upload_id DESC) AS rn
  FROM fr f LEFT JOIN up
    ON up.site_id = f.site_id AND up.device_id = f.device_id AND up.uploaded_at <= f.ts
  WHERE f.ts IS NOT NULL),
chosen AS (SELECT * FROM pick WHERE rn = 1),
ev0 AS (
  SELECT c.frame_seq, z.roi_id, c.site_id, c.device_id, c.ts,
         least(greatest(coalesce(z.x1, 0), 0), c.width) AS x1,
         least(greatest(coalesce(z.x2, c.width), 0), c.width) AS x2,
         least(greatest(coalesce(z.y1, 0), 0), c.height) AS y1,
         least(greatest(coalesce(z.y2, c.height), 0), c.height) AS y2
  FROM chosen c JOIN zones z ON z.upload_id = c.upload_id
  UNION ALL
  SELECT frame_seq, 1, site_id, device_id, ts, 0, width, 0, height FROM chosen WHERE upload_id IS NULL),
ev AS (SELECT * FROM ev0 WHERE x2 > x1 AND y2 > y1),
firsts AS (SELECT frame_seq, min(roi_id) AS first_roi FROM persons GROUP BY frame_seq),
marked AS (
  SELECT ev.*, coalesce(firsts.first_roi <= ev.roi_id, false) AS hit
  FROM ev LEFT JOIN firsts USING (frame_seq)),
sentinels AS (
  SELECT frame_seq, roi_id AS zone, site_id, device_id, ts, 1000000 AS roi_id, 'none' AS label_type,
         -999.0::DOUBLE AS confidence,
         list_transform(range(17), lambda i: [-1.0, -1.0, -1.0]::DOUBLE[]) AS keypoints,
         -500 AS box_x1, -500 AS box_y1, -500 AS box_x2, -500 AS box_y2
  FROM marked WHERE NOT hit),
raw AS (
  SELECT site_id, device_id, frame_seq, roi_id AS zone, det_id, ts, roi_id, label_type, confidence,
         keypoints, box_x1, box_y1, box_x2, box_y2
  FROM persons WHERE ts IS NOT NULL
  UNION ALL
  SELECT site_id, device_id, frame_seq, zone, NULL::BIGINT, ts, roi_id, label_type, confidence,
         keypoints, box_x1, box_y1, box_x2, box_y2
  FROM sentinels),
lr AS (SELECT rule_id, label, condicoes AS c FROM safety_rules WHERE scope = 'local'),
checks AS ({checks_raw}
lab AS (
  SELECT site_id, device_id, frame_seq, zone, det_id, ts,
         map_from_entries(list({'key': rule_label,
                                'value': (coalesce(label_ok, true) AND coalesce(confidence_ok, true)
                                          AND coalesce(zone_ok, true) AND coalesce(pose_ok, true))::INT}
                               ORDER BY rule_id)) AS flags
  FROM checks GROUP BY site_id, device_id, frame_seq, zone, det_id, ts)
""".replace("{checks_raw}", _checks("raw") + "),")

_NEAREST = """
pairs AS (
  SELECT l.site_id, l.frame_seq AS lf, l.zone AS lz, l.det_id AS ld, l.ts AS lts, l.flags AS lflags,
         r.device_id AS rdev, r.frame_seq AS rf, r.zone AS rz, r.det_id AS rd, r.flags AS rflags,
         epoch_us(r.ts) - epoch_us(l.ts) AS dt
  FROM L l JOIN R r ON r.site_id = l.site_id
   AND abs(epoch_us(r.ts) - epoch_us(l.ts)) <= 500000),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY site_id, lf, lz, ld, rdev
      ORDER BY abs(dt), dt > 0,
               CASE WHEN dt <= 0 THEN rf END DESC NULLS LAST,
               CASE WHEN dt <= 0 THEN rz END DESC NULLS LAST,
               CASE WHEN dt <= 0 THEN rd END DESC NULLS LAST,
               CASE WHEN dt > 0 THEN rf END ASC NULLS FIRST,
               CASE WHEN dt > 0 THEN rz END ASC NULLS FIRST,
               CASE WHEN dt > 0 THEN rd END ASC NULLS FIRST) AS rn
  FROM pairs),
matched AS (SELECT * FROM ranked WHERE rn = 1)
"""

PERSON_FILTER_SQL = f"WITH {_BASE} SELECT * FROM persons"

FRAME_ZONE_EVALUATIONS_SQL = f"WITH {_BASE} SELECT * FROM ev"

SENTINEL_FILL_SQL = f"WITH {_BASE} SELECT * FROM sentinels"

DETECTION_LABELLING_SQL = f"WITH {_BASE} SELECT * FROM lab"

RULE_CONDITION_CHECKS_SQL = f"""
WITH {_BASE},
pchecks AS ({_checks("persons")})
SELECT det_id, rule_id, rule_label AS label, label_ok, confidence_ok, zone_ok, pose_ok, distance,
       (coalesce(label_ok, true) AND coalesce(confidence_ok, true)
        AND coalesce(zone_ok, true) AND coalesce(pose_ok, true))::INT AS flag
FROM pchecks
"""

NEAREST_ASOF_JOIN_SQL = f"""
WITH {_BASE},
L AS (SELECT * FROM lab WHERE device_id = 'cam1'),
R AS (SELECT * FROM lab WHERE device_id <> 'cam1'),
{_NEAREST}
SELECT lf AS left_frame_seq, lz AS left_zone, ld AS left_det_id, rdev AS right_device_id, site_id,
       rf AS right_frame_seq, rz AS right_zone, rd AS right_det_id, dt AS dt_us
FROM matched
"""

_FUSED = f"""
WITH {_BASE},
roster AS (
  SELECT site_id, list(DISTINCT device_id ORDER BY device_id) AS roster FROM topology GROUP BY site_id),
ok_roster AS (SELECT * FROM roster WHERE len(roster) >= 3 AND list_contains(roster, 'cam1')),
L AS (SELECT lab.* FROM lab JOIN ok_roster USING (site_id) WHERE device_id = 'cam1'),
R AS (SELECT lab.* FROM lab JOIN ok_roster o USING (site_id)
      WHERE device_id <> 'cam1' AND list_contains(o.roster, device_id)),
{_NEAREST},
renamed AS (
  SELECT *, list_transform(map_entries(rflags),
                           lambda e: {{'key': e.key || '_' || rdev, 'value': e.value}}) AS rentries
  FROM matched),
per_anchor AS (
  SELECT site_id, lf, lz, ld, any_value(lts) AS ts, any_value(lflags) AS lflags, count(*) AS peers,
         flatten(list(rentries)) AS peer_entries
  FROM renamed GROUP BY site_id, lf, lz, ld),
fused0 AS (
  SELECT p.site_id, p.lf AS frame_seq, p.lz AS zone, p.ld AS det_id, p.ts, o.roster,
         map_from_entries(list_sort(list_concat(
            list_transform(map_entries(p.lflags), lambda e: {{'key': e.key || '_cam1', 'value': e.value}}),
            p.peer_entries))) AS flags
  FROM per_anchor p JOIN ok_roster o USING (site_id)
  WHERE p.peers = len(o.roster) - 1),
gr AS (SELECT rule_id, nome, label, prioridade, device_flags FROM safety_rules
       WHERE scope = 'global' AND prioridade < 999),
gm AS (
  SELECT f.site_id, f.frame_seq, f.zone, f.det_id, gr.nome, gr.prioridade, gr.rule_id
  FROM fused0 f CROSS JOIN gr
  WHERE coalesce(list_bool_and(list_transform(map_entries(gr.device_flags),
          lambda e: list_contains(f.roster, e.key)
                    AND (e.value IS NULL OR coalesce(f.flags[gr.label || '_' || e.key], 0) = e.value))), true)),
status AS (
  SELECT site_id, frame_seq, zone, det_id, arg_min(nome, {{'p': prioridade, 'r': rule_id}}) AS nome
  FROM gm GROUP BY site_id, frame_seq, zone, det_id),
fused AS (
  SELECT f.site_id, f.frame_seq, f.zone, f.det_id, f.ts, f.flags, coalesce(s.nome, 'SAFE') AS global_status
  FROM fused0 f LEFT JOIN status s
    ON s.site_id = f.site_id AND s.frame_seq = f.frame_seq AND s.zone = f.zone
   AND s.det_id IS NOT DISTINCT FROM f.det_id)
"""

SITE_STATUS_FUSION_SQL = _FUSED + " SELECT * FROM fused"

STATUS_COUNTS_SQL = _FUSED + """,
daily AS (
  SELECT site_id, CAST(timezone('UTC', ts) AS DATE) AS day, global_status, count(*) AS rows
  FROM fused GROUP BY site_id, day, global_status)
SELECT site_id, day, global_status, rows, rows / sum(rows) OVER (PARTITION BY site_id, day) AS share
FROM daily
"""

STATUS_TIMELINE_SQL = _FUSED + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts, frame_seq, zone, det_id NULLS FIRST) AS i,
         lag(global_status) OVER (PARTITION BY site_id ORDER BY ts, frame_seq, zone, det_id NULLS FIRST) AS prev
  FROM fused),
seg AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> global_status THEN 1 ELSE 0 END)
            OVER (PARTITION BY site_id ORDER BY i) AS segment_no
  FROM ordered)
SELECT site_id, segment_no::INT AS segment_no, any_value(global_status) AS global_status,
       arg_min(ts, i) AS started_at, arg_max(ts, i) AS ended_at, count(*) AS rows
FROM seg GROUP BY site_id, segment_no
"""

DEVICE_SYNC_GAPS_SQL = f"""
WITH {_BASE},
L AS (SELECT * FROM lab WHERE device_id = 'cam1'),
R AS (SELECT * FROM lab WHERE device_id <> 'cam1'),
{_NEAREST},
cams AS (SELECT DISTINCT site_id, device_id FROM R),
anchors AS (SELECT site_id, count(*) AS anchor_rows FROM L GROUP BY site_id),
stats AS (SELECT site_id, rdev AS device_id, count(*) AS matched, avg(abs(dt) / 1000.0) AS mean_abs_ms,
                 max(abs(dt) / 1000.0) AS max_abs_ms FROM matched GROUP BY ALL)
SELECT c.site_id, c.device_id, coalesce(a.anchor_rows, 0) AS anchor_rows,
       coalesce(s.matched, 0) AS matched,
       CASE WHEN coalesce(a.anchor_rows, 0) = 0 THEN NULL
            ELSE coalesce(s.matched, 0) / a.anchor_rows END AS match_share,
       s.mean_abs_ms, s.max_abs_ms
FROM cams c LEFT JOIN anchors a USING (site_id) LEFT JOIN stats s USING (site_id, device_id)
"""

RULE_HIT_RATES_SQL = f"""
WITH {_BASE},
p AS (SELECT site_id, device_id, date_trunc('hour', ts) AS hour, flags
      FROM lab WHERE det_id IS NOT NULL),
e AS (SELECT site_id, device_id, hour, unnest(map_entries(flags)) AS kv FROM p)
SELECT site_id, device_id, hour, kv.key AS label, count(*) AS persons,
       sum(kv.value) AS hits, sum(kv.value) / count(*) AS share
FROM e GROUP BY ALL
"""

ZONE_UPLOAD_MERGE_SQL = """
WITH latest AS (
  SELECT site_id, device_id, arg_max(upload_id, {'t': uploaded_at, 'u': upload_id}) AS upload_id
  FROM zones GROUP BY site_id, device_id)
SELECT z.site_id, z.device_id, z.roi_id, z.upload_id, z.x1, z.x2, z.y1, z.y2, z.uploaded_at
FROM zones z JOIN latest USING (site_id, device_id, upload_id)
"""

ZONE_CLAMP_SQL = """
WITH c AS (
  SELECT upload_id, roi_id, site_id, device_id,
         least(greatest(coalesce(x1, 0), 0), 1920) AS x1, least(greatest(coalesce(x2, 1920), 0), 1920) AS x2,
         least(greatest(coalesce(y1, 0), 0), 1080) AS y1, least(greatest(coalesce(y2, 1080), 0), 1080) AS y2
  FROM zones)
SELECT *, x2 > x1 AND y2 > y1 AS kept FROM c
"""

ZONE_RECT_CORNERS_SQL = """
WITH r AS (SELECT upload_id, roi_id, x1 AS x, y1 AS y, x2 - x1 AS w, y2 - y1 AS h FROM zones
           WHERE x1 IS NOT NULL AND x2 IS NOT NULL AND y1 IS NOT NULL AND y2 IS NOT NULL)
SELECT upload_id, roi_id,
       CASE WHEN x = 0 AND y = 0 AND w = 0 AND h = 0 THEN NULL ELSE x END AS x1,
       CASE WHEN x = 0 AND y = 0 AND w = 0 AND h = 0 THEN NULL ELSE y END AS y1,
       CASE WHEN x = 0 AND y = 0 AND w = 0 AND h = 0 THEN NULL ELSE x + w END AS x2,
       CASE WHEN x = 0 AND y = 0 AND w = 0 AND h = 0 THEN NULL ELSE y + h END AS y2,
       x = 0 AND y = 0 AND w = 0 AND h = 0 AS whole_frame
FROM r
"""
