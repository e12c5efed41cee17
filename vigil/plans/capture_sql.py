"""Reference SQL (DuckDB dialect) for the capture jobs.

The batch clock is written as a recursive walk over each session's frames.
"""

from vigil.plans.labelling_sql import _BASE

_SESSIONS = """
valid AS (SELECT * FROM commands WHERE command IN ('START', 'STOP')),
ordered AS (
  SELECT *, lead(arrival_ts) OVER w AS next_ts, lead(command) OVER w AS next_cmd
  FROM valid WINDOW w AS (PARTITION BY site_id, device_id ORDER BY arrival_ts, cmd_seq)),
sessions AS (
  SELECT site_id, device_id,
         (row_number() OVER (PARTITION BY site_id, device_id ORDER BY arrival_ts, cmd_seq))::INT AS session_no,
         cmd_seq AS start_cmd_seq, arrival_ts AS started_at, next_ts AS ended_at, next_cmd AS end_reason,
         coalesce(config.save_interval, 5.0) AS save_interval, coalesce(config.max_saves, 10)::INT AS max_saves
  FROM ordered WHERE command = 'START')
"""

_BATCHES = """
sf AS (
  SELECT f.frame_seq, f.site_id, f.device_id, f.ts, s.session_no, s.started_at, s.save_interval, s.max_saves,
         row_number() OVER (PARTITION BY f.site_id, f.device_id, s.session_no ORDER BY f.frame_seq) AS i
  FROM (SELECT DISTINCT frame_seq, site_id, device_id, ts FROM frames WHERE ts IS NOT NULL) f
  JOIN sessions s ON s.site_id = f.site_id AND s.device_id = f.device_id
   AND s.started_at <= f.ts AND (s.ended_at IS NULL OR f.ts < s.ended_at)),
walk AS (
  SELECT site_id, device_id, session_no, i, frame_seq, ts, max_saves,
         epoch_us(ts) - epoch_us(started_at) >= save_interval * 1e6 AS closes,
         CASE WHEN epoch_us(ts) - epoch_us(started_at) >= save_interval * 1e6 THEN epoch_us(ts)
              ELSE epoch_us(started_at) END AS clock,
         1 AS batch_no,
         CASE WHEN epoch_us(ts) - epoch_us(started_at) >= save_interval * 1e6 THEN 1 ELSE 0 END AS done,
         save_interval
  FROM sf WHERE i = 1 AND max_saves > 0
  UNION ALL
  SELECT n.site_id, n.device_id, n.session_no, n.i, n.frame_seq, n.ts, n.max_saves,
         epoch_us(n.ts) - w.clock >= n.save_interval * 1e6,
         CASE WHEN epoch_us(n.ts) - w.clock >= n.save_interval * 1e6 THEN epoch_us(n.ts) ELSE w.clock END,
         CASE WHEN w.closes THEN w.batch_no + 1 ELSE w.batch_no END,
         w.done + CASE WHEN epoch_us(n.ts) - w.clock >= n.save_interval * 1e6 THEN 1 ELSE 0 END,
         n.save_interval
  FROM walk w JOIN sf n ON n.site_id = w.site_id AND n.device_id = w.device_id
   AND n.session_no = w.session_no AND n.i = w.i + 1
  WHERE w.done < w.max_saves),
final AS (
  SELECT w.*, max(done) OVER (PARTITION BY site_id, device_id, session_no) AS closed
  FROM walk w),
batches AS (
  SELECT frame_seq, site_id, device_id, ts, session_no, batch_no::INT AS batch_no,
         batch_no <= closed AS complete, closes, max_saves, closed
  FROM final)
"""

CAPTURE_SESSIONS_SQL = f"WITH {_SESSIONS} SELECT * FROM sessions"

INTERVAL_BATCHES_SQL = f"""
WITH RECURSIVE {_SESSIONS}, {_BATCHES}
SELECT frame_seq, site_id, device_id, ts, session_no, batch_no, complete FROM batches
"""

_SUMMARY = """
summary AS (
  SELECT site_id, device_id, session_no, batch_no, count(*) AS frames, min(frame_seq) AS first_frame_seq,
         max(frame_seq) AS last_frame_seq, max(CASE WHEN closes THEN ts END) AS closed_at,
         bool_and(complete) AS complete, any_value(max_saves) AS max_saves, any_value(closed) AS closed
  FROM batches GROUP BY site_id, device_id, session_no, batch_no),
summary2 AS (
  SELECT site_id, device_id, session_no, batch_no, frames, first_frame_seq, last_frame_seq, closed_at, complete,
         batch_no = max(batch_no) OVER (PARTITION BY site_id, device_id, session_no)
           AND closed >= max_saves AS finished
  FROM summary)
"""

CAPTURE_BATCHES_SQL = f"WITH RECURSIVE {_SESSIONS}, {_BATCHES}, {_SUMMARY} SELECT * FROM summary2"

SESSION_LABEL_SUMMARY_SQL = f"""
WITH RECURSIVE {_BASE}, {_SESSIONS}, {_BATCHES},
j AS (SELECT l.site_id, l.device_id, b.session_no, l.det_id, unnest(map_entries(l.flags)) AS kv
      FROM lab l JOIN batches b USING (frame_seq))
SELECT site_id, device_id, session_no, kv.key AS label, count(*) AS rows, count(det_id) AS persons,
       sum(kv.value)::BIGINT AS hits
FROM j GROUP BY site_id, device_id, session_no, kv.key
"""
