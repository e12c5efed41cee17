"""Reference SQL (DuckDB dialect) for the frame and alarm jobs.

The alarm queries use the straightforward window formulation (one running
window per camera), which is fine for checking results on small tables.
"""

from vigil.plans.labelling_sql import _BASE

_FRAMES = """
f AS (SELECT DISTINCT frame_seq, site_id, device_id, ts FROM frames WHERE ts IS NOT NULL),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_id, device_id ORDER BY frame_seq)))
                / 1e6 AS gap_s
      FROM f)
"""

FRAME_RATE_SQL = f"""
WITH {_FRAMES}
SELECT frame_seq, site_id, device_id, ts,
       CASE WHEN gap_s IS NULL OR gap_s = 0 THEN 0 ELSE trunc(1.0 / gap_s)::INT END AS fps
FROM g
"""

CAMERA_HEALTH_SQL = """
WITH c AS (
  SELECT frame_seq, any_value(site_id) AS site_id, any_value(device_id) AS device_id, any_value(ts) AS ts,
         count(*) AS copies, max((pixels IS NULL)::INT) AS no_px
  FROM frames GROUP BY frame_seq),
o AS (
  SELECT frame_seq, ts < lag(ts) OVER (PARTITION BY site_id, device_id ORDER BY frame_seq) AS late
  FROM c WHERE ts IS NOT NULL)
SELECT site_id, device_id, date_trunc('hour', ts) AS hour, count(*) AS frames,
       sum(copies - 1) AS replays, count(*) FILTER (WHERE late) AS late, sum(no_px) AS no_pixels
FROM c LEFT JOIN o USING (frame_seq)
GROUP BY ALL
"""

FRAME_ROLLUP_SQL = """
WITH f AS (SELECT DISTINCT frame_seq, site_id, device_id, ts FROM frames WHERE ts IS NOT NULL),
p AS (SELECT DISTINCT det_id, frame_seq, roi_id, confidence, box_x1, box_y1, box_x2, box_y2
      FROM detections WHERE class_id = 0 AND keypoints IS NOT NULL),
agg AS (
  SELECT frame_seq,
         list({'det_id': det_id, 'roi_id': roi_id, 'confidence': confidence, 'box_x1': box_x1,
               'box_y1': box_y1, 'box_x2': box_x2, 'box_y2': box_y2} ORDER BY roi_id, det_id) AS persons
  FROM p GROUP BY frame_seq)
SELECT f.frame_seq, f.site_id, f.device_id, f.ts, strftime(f.ts, '%Y-%m-%dT%H:%M:%S.%f') AS ts_iso,
       coalesce(len(agg.persons), 0) > 0 AS any_person, coalesce(agg.persons, []) AS persons
FROM f LEFT JOIN agg USING (frame_seq)
"""

ZONE_OCCUPANCY_SQL = """
WITH p AS (SELECT DISTINCT det_id, frame_seq, site_id, device_id, ts, roi_id
           FROM detections WHERE class_id = 0 AND keypoints IS NOT NULL AND ts IS NOT NULL),
pf AS (SELECT site_id, device_id, roi_id, date_trunc('minute', ts) AS minute, frame_seq, count(*) AS n
       FROM p GROUP BY ALL)
SELECT site_id, device_id, roi_id, minute, sum(n)::BIGINT AS person_rows, count(*) AS frames_with_person,
       max(n)::INT AS max_persons
FROM pf GROUP BY site_id, device_id, roi_id, minute
"""

TIME_FORMATS_SQL = """
SELECT DISTINCT det_id, ts, epoch_us(ts) / 1e6 AS epoch_s,
       round_even(epoch_us(ts) / 1000.0, 0)::BIGINT AS epoch_ms,
       strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text
FROM detections WHERE ts IS NOT NULL
"""

_ON = """
fo AS (SELECT DISTINCT frame_seq, ts FROM frames WHERE ts IS NOT NULL),
on_ev AS (
  SELECT p.frame_seq, (row_number() OVER (PARTITION BY p.frame_seq ORDER BY p.roi_id, p.det_id) - 1)::INT
           AS polygon_id,
         p.det_id, p.site_id, p.device_id, fo.ts, p.roi_id, p.confidence, p.box_x1, p.box_y1, p.box_x2, p.box_y2
  FROM persons p JOIN fo USING (frame_seq))
"""

_EVAL_ORDER = """
ix AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, device_id ORDER BY frame_seq, roi_id) AS idx
  FROM marked),
lh AS (
  SELECT *, max(CASE WHEN hit THEN idx END) OVER (
              PARTITION BY site_id, device_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS last_hit
  FROM ix),
off_ev AS (
  SELECT frame_seq, roi_id, site_id, device_id, ts FROM lh
  WHERE NOT hit AND ((last_hit IS NULL AND idx = 1) OR idx - last_hit = 11))
"""

ALARM_ON_EVENTS_SQL = f"WITH {_BASE}, {_ON} SELECT * FROM on_ev"

ALARM_DEBOUNCE_SQL = f"WITH {_BASE}, {_EVAL_ORDER} SELECT * FROM off_ev"

ALARM_DAILY_SUMMARY_SQL = f"""
WITH {_BASE}, {_ON}, {_EVAL_ORDER},
tele AS (SELECT site_id, device_id, ts, true AS status, frame_seq FROM on_ev
       UNION ALL SELECT site_id, device_id, ts, false, frame_seq FROM off_ev)
SELECT site_id, device_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE status) AS on_events,
       count(*) FILTER (WHERE NOT status) AS off_events,
       count(DISTINCT frame_seq) FILTER (WHERE status) AS frames_with_person
FROM tele GROUP BY ALL
"""

ALARM_ON_PERIODS_SQL = f"""
WITH {_BASE}, {_EVAL_ORDER},
h AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, device_id ORDER BY idx) AS hit_no,
         lag(idx) OVER (PARTITION BY site_id, device_id ORDER BY idx) AS prev_hit
  FROM ix WHERE hit),
s AS (
  SELECT *, sum(CASE WHEN prev_hit IS NULL OR idx - prev_hit > 11 THEN 1 ELSE 0 END)
              OVER (PARTITION BY site_id, device_id ORDER BY idx) AS period_no
  FROM h),
p AS (
  SELECT site_id, device_id, period_no, arg_min(frame_seq, idx) AS start_frame_seq,
         arg_min(ts, idx) AS started_at, max(idx) AS end_hit, count(*) AS hits
  FROM s GROUP BY site_id, device_id, period_no)
SELECT p.site_id, p.device_id, p.period_no::INT AS period_no, p.start_frame_seq, p.started_at,
       ix.frame_seq AS end_frame_seq, ix.ts AS ended_at, p.hits
FROM p LEFT JOIN ix ON ix.site_id = p.site_id AND ix.device_id = p.device_id AND ix.idx = p.end_hit + 11
"""

ALARM_EVENTS_SQL = f"""
WITH {_BASE}, {_ON}, {_EVAL_ORDER},
tele AS (
  SELECT frame_seq, true AS status, polygon_id, roi_id, site_id, device_id, ts FROM on_ev
  UNION ALL
  SELECT frame_seq, false, NULL::INT, roi_id, site_id, device_id, ts FROM off_ev)
SELECT *, round_even(epoch_us(ts) / 1000.0, 0)::BIGINT AS ts_ms FROM tele
"""
