"""Reference SQL (DuckDB dialect) for the message, roster and parameter jobs."""

_DECODED = """
j0 AS (SELECT *, try(json(payload)) AS j FROM messages),
j1 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS valid_json FROM j0),
dec AS (
  SELECT msg_seq, receiver, arrival_ts, topic, payload,
         CASE WHEN regexp_matches(topic, '^[^/]+/agg$') THEN 'agg'
              WHEN contains(topic, 'dataset') THEN 'dataset'
              WHEN topic = 'system/peers' THEN 'peers'
              WHEN starts_with(topic, 'system/control/') THEN 'control'
              ELSE 'other' END AS kind,
         valid_json,
         CASE WHEN valid_json THEN j->>'$.id' END AS sender_id,
         CASE WHEN valid_json AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN (j->>'$.ts')::DOUBLE END AS sent_ts,
         CASE WHEN valid_json AND json_type(j, '$.trained_params') = 'OBJECT'
              THEN map_from_entries(list_transform(json_keys(j, '$.trained_params'),
                     lambda k: {'key': k, 'value': json_extract_string(j, '$.trained_params."' || k || '"')}))
         END AS params,
         CASE WHEN valid_json AND json_type(j, '$.labelled_df') = 'ARRAY'
              THEN json_array_length(j, '$.labelled_df')::INT END AS label_rows
  FROM j1),
dec2 AS (
  SELECT *, CASE WHEN kind IN ('agg', 'dataset') THEN split_part(topic, '/', 1) END AS sender_key
  FROM dec),
decoded AS (
  SELECT *, sender_key = receiver AS own,
         CASE WHEN kind NOT IN ('agg', 'dataset') THEN NULL
              WHEN NOT valid_json THEN 'bad_json'
              WHEN sender_key = receiver THEN 'own'
              WHEN sender_id IS NULL THEN 'no_id'
              WHEN sent_ts IS NULL THEN 'no_ts'
              WHEN kind = 'dataset' AND coalesce(label_rows, 0) = 0 THEN 'empty_set' END AS reason
  FROM dec2),
routed AS (
  SELECT *, CASE WHEN kind = 'agg' AND NOT coalesce(own, false) THEN 'aggregator'
                 WHEN kind = 'dataset' AND NOT coalesce(own, false) THEN 'labeller'
                 WHEN kind = 'control' THEN 'controller'
                 WHEN kind = 'peers' THEN 'roster' END AS consumer
  FROM decoded),
env AS (
  SELECT *, CASE WHEN NOT valid_json THEN 'bad_json'
                 WHEN sender_id IS NULL THEN 'no_id'
                 WHEN sent_ts IS NULL THEN 'no_ts'
                 WHEN consumer = 'labeller' AND coalesce(label_rows, 0) = 0 THEN 'empty_set' END AS env_reason
  FROM routed WHERE consumer IN ('aggregator', 'labeller')),
updates AS (SELECT * FROM env WHERE consumer = 'aggregator' AND env_reason IS NULL),
stale AS (
  SELECT *, coalesce(sent_ts > max(sent_ts) OVER (
              PARTITION BY receiver, sender_id ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            true) AS kept
  FROM updates)
"""

_ROSTER = """
a0 AS (SELECT *, list_filter(string_split_regex(text, '\\s+'), lambda x: x <> '') AS f FROM announcements),
a1 AS (
  SELECT ann_seq, receiver_node, arrival_ts, source_ip AS ip, TRY_CAST(f[2] AS INT) AS port,
         TRY_CAST(f[3] AS BIGINT) AS node_id, f[4] AS device_id
  FROM a0
  WHERE (starts_with(text, 'hello') OR starts_with(text, 'hi')) AND len(f) = 4
    AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$')
    AND source_ip <> receiver_ip),
roster AS (
  SELECT receiver_node, ip, port, node_id, device_id,
         arg_min(arrival_ts, {'t': arrival_ts, 's': ann_seq}) AS first_seen,
         arg_min(ann_seq, {'t': arrival_ts, 's': ann_seq}) AS first_ann_seq
  FROM a1 WHERE port IS NOT NULL AND node_id IS NOT NULL
  GROUP BY receiver_node, ip, port, node_id, device_id)
"""

MESSAGE_DECODE_SQL = f"""
WITH {_DECODED}
SELECT msg_seq, receiver, arrival_ts, kind, sender_key, own, valid_json, sender_id, sent_ts, params,
       label_rows, reason
FROM decoded
"""

TOPIC_FILTER_SQL = f"WITH {_DECODED} SELECT msg_seq, receiver, topic, consumer FROM routed WHERE consumer IS NOT NULL"

ENVELOPE_FILTER_SQL = f"""
WITH {_DECODED}
SELECT msg_seq, receiver, consumer, env_reason IS NULL AS kept, env_reason AS reason FROM env
"""

STALE_UPDATE_FILTER_SQL = f"WITH {_DECODED} SELECT msg_seq, receiver, sender_id, sent_ts, kept FROM stale"

UPDATE_REPLAY_RATE_SQL = f"""
WITH {_DECODED},
firsts AS (SELECT receiver, payload, min(msg_seq) AS first_seq FROM messages GROUP BY ALL)
SELECT s.receiver, s.sender_id, count(*) AS updates,
       count(*) FILTER (WHERE s.msg_seq > f.first_seq) AS redelivered,
       count(*) FILTER (WHERE NOT s.kept) AS stale,
       count(*) FILTER (WHERE NOT s.kept) / count(*) AS dropped_share
FROM stale s JOIN firsts f USING (receiver, payload)
GROUP BY s.receiver, s.sender_id
"""

MESSAGE_LATENCY_SQL = f"""
WITH {_DECODED},
d AS (SELECT receiver, kind, epoch_us(arrival_ts) / 1e6 - sent_ts AS delay FROM decoded
      WHERE kind IN ('agg', 'dataset') AND sent_ts IS NOT NULL)
SELECT receiver, kind, count(*) AS messages, avg(delay) AS mean_s, min(delay) AS min_s, max(delay) AS max_s
FROM d GROUP BY receiver, kind
"""

ROSTER_BUILD_SQL = f"WITH {_ROSTER} SELECT * FROM roster"

QUORUM_GATE_SQL = f"""
WITH {_DECODED}, {_ROSTER},
nodes AS (SELECT replace(ip, '.', '_') AS receiver, node_id, min_peers FROM topology),
at_node AS (SELECT u.msg_seq, u.receiver, u.arrival_ts, n.node_id, n.min_peers FROM updates u JOIN nodes n USING (receiver))
SELECT a.msg_seq, a.receiver, a.node_id, count(r.receiver_node) AS known_peers, a.min_peers,
       count(r.receiver_node) >= a.min_peers AS passed
FROM at_node a LEFT JOIN roster r ON r.receiver_node = a.node_id AND r.first_seen <= a.arrival_ts
GROUP BY a.msg_seq, a.receiver, a.node_id, a.min_peers
"""

_TARGETS = """
lists AS (
  SELECT node_id, 'aggregation' AS list, unnest(range(len(aggregation_topology))) AS position,
         unnest(aggregation_topology) AS target FROM topology
  UNION ALL
  SELECT node_id, 'pipeline', unnest(range(len(pipeline_topology))), unnest(pipeline_topology) FROM topology),
targets AS (
  SELECT l.node_id, l.list, l.position::INT AS position, l.target AS target_node, r.ip AS target_ip,
         r.port AS target_port, r.device_id AS target_device
  FROM lists l JOIN roster r ON r.receiver_node = l.node_id AND r.node_id = l.target)
"""

TARGET_RESOLUTION_SQL = f"WITH {_ROSTER}, {_TARGETS} SELECT * FROM targets"

UPDATE_FANOUT_SQL = f"""
WITH {_ROSTER}, {_TARGETS},
central AS (
  SELECT node_id, 'central' AS via, 0 AS position, central_id AS recipient_node FROM topology
  WHERE mode = 'federated' AND central_id IS NOT NULL AND central_id <> node_id),
gossip_targets AS (
  SELECT t.node_id, 'target' AS via, t.position, t.target_node AS recipient_node
  FROM targets t JOIN topology g ON g.node_id = t.node_id
  WHERE g.mode = 'gossip' AND t.list = 'pipeline' AND t.target_node <> t.node_id),
everyone AS (
  SELECT g.node_id, 'everyone' AS via,
         (row_number() OVER (PARTITION BY g.node_id ORDER BY r.node_id) - 1)::INT AS position,
         r.node_id AS recipient_node
  FROM topology g JOIN (SELECT DISTINCT receiver_node, node_id FROM roster) r ON r.receiver_node = g.node_id
  WHERE g.mode = 'gossip' AND r.node_id <> g.node_id
    AND g.node_id NOT IN (SELECT node_id FROM gossip_targets))
SELECT * FROM central UNION ALL SELECT * FROM gossip_targets UNION ALL SELECT * FROM everyone
"""

_LATEST = f"""
{_DECODED},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY receiver, sender_id ORDER BY sent_ts DESC, msg_seq) AS rn
    FROM updates) WHERE rn = 1),
entries AS (SELECT receiver, sender_id, msg_seq, unnest(map_entries(params)) AS kv FROM latest)
"""

PARAM_MEAN_SQL = f"""
WITH {_LATEST},
nodes AS (SELECT receiver, count(*) AS nodes FROM latest GROUP BY receiver),
sums AS (
  SELECT receiver, kv.key AS param, sum(TRY_CAST(kv.value AS DOUBLE)) AS total,
         count(*) FILTER (WHERE TRY_CAST(kv.value AS DOUBLE) IS NULL) AS bad
  FROM entries GROUP BY receiver, kv.key)
SELECT s.receiver, s.param, n.nodes::INT AS nodes, s.total / n.nodes AS value
FROM sums s JOIN nodes n USING (receiver) WHERE s.bad = 0
"""

PARAM_VOTE_SQL = f"""
WITH {_LATEST},
counts AS (
  SELECT receiver, kv.key AS param, kv.value AS value, count(*) AS votes, min(msg_seq) AS first_seq
  FROM entries GROUP BY receiver, kv.key, kv.value)
SELECT receiver, param, value, votes::INT AS votes FROM (
  SELECT *, row_number() OVER (PARTITION BY receiver, param ORDER BY votes DESC, first_seq) AS rn FROM counts)
WHERE rn = 1
"""

LABEL_SET_COLLECT_SQL = f"""
WITH {_DECODED},
cand AS (SELECT * FROM decoded WHERE kind = 'dataset' AND valid_json AND sender_id IS NOT NULL
         AND coalesce(label_rows, 0) > 0),
latest AS (
  SELECT receiver, sender_id, arg_max(msg_seq, msg_seq) AS msg_seq, arg_max(label_rows, msg_seq) AS label_rows,
         arg_max(own, msg_seq) AS own
  FROM cand GROUP BY receiver, sender_id),
ready AS (
  SELECT receiver, coalesce(bool_or(own), false)
         AND count(DISTINCT CASE WHEN NOT coalesce(own, false) THEN sender_id END) >= 2 AS ready
  FROM latest GROUP BY receiver)
SELECT l.receiver, l.sender_id, l.msg_seq, l.label_rows, l.own, r.ready FROM latest l JOIN ready r USING (receiver)
"""

LABELLED_HISTORY_SQL = f"""
WITH {_DECODED},
cand AS (SELECT * FROM decoded WHERE kind = 'dataset' AND valid_json AND sender_id IS NOT NULL
         AND coalesce(label_rows, 0) > 0),
chosen AS (
  SELECT receiver, sender_id, arg_max(payload, msg_seq) AS payload, arg_max(label_rows, msg_seq) AS n
  FROM cand GROUP BY receiver, sender_id),
entries AS (
  SELECT receiver, sender_id, unnest(range(n)) AS position, payload FROM chosen),
parsed AS (
  SELECT receiver, sender_id, position::INT AS position,
         json_extract(payload, '$.labelled_df[' || position || ']') AS entry
  FROM entries)
SELECT receiver, sender_id, position,
       strptime(json_extract_string(entry, '$.ts') || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z') AS ts,
       map_from_entries(list_sort(list_transform(list_filter(json_keys(entry), lambda k: k <> 'ts'),
           lambda k: {{'key': k, 'value': TRY_CAST(json_extract_string(entry, '$."' || k || '"') AS INT)}}))) AS flags
FROM parsed
"""

STALE_FILTER_KEPT_SQL = f"WITH {_DECODED} SELECT msg_seq, receiver, sender_id, sent_ts FROM stale WHERE kept"

LABEL_SET_FUSION_SQL = f"""
WITH {_DECODED},
cand AS (SELECT * FROM decoded WHERE kind = 'dataset' AND valid_json AND sender_id IS NOT NULL
         AND coalesce(label_rows, 0) > 0),
chosen AS (
  SELECT receiver, sender_id, arg_max(payload, msg_seq) AS payload, arg_max(label_rows, msg_seq) AS n,
         arg_max(own, msg_seq) AS own
  FROM cand GROUP BY receiver, sender_id),
ready AS (
  SELECT receiver FROM chosen GROUP BY receiver
  HAVING coalesce(bool_or(own), false) AND count(DISTINCT CASE WHEN NOT coalesce(own, false) THEN sender_id END) >= 2),
entries AS (
  SELECT c.receiver, c.sender_id, c.own, unnest(range(c.n)) AS position, c.payload
  FROM chosen c JOIN ready USING (receiver)),
parsed AS (
  SELECT receiver, sender_id, own, position::INT AS position,
         json_extract(payload, '$.labelled_df[' || position || ']') AS entry
  FROM entries),
hist AS (
  SELECT receiver, sender_id, own, position,
         strptime(json_extract_string(entry, '$.ts') || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z') AS ts,
         map_from_entries(list_transform(list_filter(json_keys(entry), lambda k: k <> 'ts'),
             lambda k: {{'key': k, 'value': TRY_CAST(json_extract_string(entry, '$."' || k || '"') AS INT)}})) AS flags
  FROM parsed),
roster AS (SELECT receiver, list(DISTINCT sender_id ORDER BY sender_id) AS roster,
                  count(DISTINCT sender_id) - 1 AS n_peers FROM hist GROUP BY receiver),
pairs AS (
  SELECT l.receiver, l.position, l.ts AS lts, l.flags AS lflags, r.sender_id AS rdev, r.position AS rp,
         r.flags AS rflags, epoch_us(r.ts) - epoch_us(l.ts) AS dt
  FROM hist l JOIN hist r ON r.receiver = l.receiver AND l.own AND NOT r.own
   AND abs(epoch_us(r.ts) - epoch_us(l.ts)) <= 500000),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY receiver, position, rdev
      ORDER BY abs(dt), dt > 0, CASE WHEN dt <= 0 THEN rp END DESC NULLS LAST,
               CASE WHEN dt > 0 THEN rp END ASC NULLS FIRST) AS rn
  FROM pairs),
matched AS (SELECT * FROM ranked WHERE rn = 1),
per_anchor AS (
  SELECT receiver, position, any_value(lts) AS ts, any_value(lflags) AS lflags, count(*) AS peers,
         flatten(list(map_entries(rflags))) AS peer_entries
  FROM matched GROUP BY receiver, position),
fused0 AS (
  SELECT p.receiver, p.position, p.ts, o.roster,
         map_from_entries(list_sort(list_concat(map_entries(p.lflags), p.peer_entries))) AS flags
  FROM per_anchor p JOIN roster o USING (receiver) WHERE p.peers = o.n_peers),
gr AS (SELECT rule_id, nome, label, prioridade, device_flags FROM safety_rules
       WHERE scope = 'global' AND prioridade < 999),
gm AS (
  SELECT f.receiver, f.position, gr.nome, gr.prioridade, gr.rule_id
  FROM fused0 f CROSS JOIN gr
  WHERE coalesce(list_bool_and(list_transform(map_entries(gr.device_flags),
          lambda e: list_contains(f.roster, e.key)
                    AND (e.value IS NULL OR coalesce(f.flags[gr.label || '_' || e.key], 0) = e.value))), true)),
status AS (
  SELECT receiver, position, arg_min(nome, {{'p': prioridade, 'r': rule_id}}) AS nome
  FROM gm GROUP BY receiver, position)
SELECT f.receiver, f.position, f.ts, f.flags, coalesce(s.nome, 'SAFE') AS global_status
FROM fused0 f LEFT JOIN status s USING (receiver, position)
"""
