"""Reference SQL (DuckDB dialect) for update validation and federated averaging."""

_VALID = """
r AS (SELECT DISTINCT ON (update_id, tensor, chunk) * FROM weight_updates),
t AS (
  SELECT update_id, tensor, arg_min(sender_node, chunk) AS sender_node,
         arg_min(receiver_node, chunk) AS receiver_node, arg_min(shape, chunk) AS shape,
         count(*)::INT AS chunks, min(chunk) AS mn, max(chunk) AS mx, count(DISTINCT chunk) AS nd,
         count(DISTINCT is_float) AS kinds, count(DISTINCT shape) AS shapes,
         bool_and(coalesce(CASE WHEN is_float THEN "values" IS NOT NULL AND int_values IS NULL
                                ELSE "values" IS NULL AND int_values IS NOT NULL END, false)) AS rows_ok,
         sum(coalesce(CASE WHEN is_float THEN len("values") ELSE len(int_values) END, 0)) AS nvals,
         bool_and(ts IS NOT NULL) AS has_ts
  FROM r GROUP BY update_id, tensor),
t2 AS (
  SELECT *, CASE WHEN len(shape) = 0 THEN 1
                 ELSE list_reduce(list_transform(shape, lambda d: d::BIGINT), lambda a, b: a * b) END AS size
  FROM t),
checked AS (
  SELECT update_id, tensor, sender_node, receiver_node, size::BIGINT AS size, chunks,
         coalesce(mn = 0 AND mx = chunks - 1 AND nd = chunks AND kinds = 1 AND shapes = 1 AND rows_ok
                  AND nvals = size, false) AS ok,
         has_ts
  FROM t2),
validated AS (
  SELECT update_id, tensor, sender_node, receiver_node, size, chunks, ok,
         bool_and(ok AND has_ts) OVER (PARTITION BY update_id) AS update_ok
  FROM checked)
"""

WEIGHT_UPDATE_VALIDATE_SQL = f"WITH {_VALID} SELECT * FROM validated"

FEDERATED_AVERAGE_SQL = f"""
WITH {_VALID},
ok AS (SELECT DISTINCT update_id FROM validated WHERE update_ok),
meta AS (
  SELECT w.update_id, any_value(w.sender_node) AS sender_node, any_value(w.receiver_node) AS receiver_node,
         max(w.ts) AS ts, min(w.arrival_ts) AS arrival_ts
  FROM weight_updates w JOIN ok USING (update_id) GROUP BY w.update_id),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY receiver_node, sender_node
                                 ORDER BY ts DESC, arrival_ts, update_id) AS rn FROM meta) WHERE rn = 1),
firsts AS (
  SELECT receiver_node, arg_min(update_id, {{'a': arrival_ts, 'u': update_id}}) AS first_id,
         count(*)::INT AS models
  FROM latest GROUP BY receiver_node),
template AS (
  SELECT f.receiver_node, f.models, r.tensor, r.chunk, r.is_float, r.shape, r.int_values
  FROM firsts f JOIN r ON r.update_id = f.first_id),
members AS (
  SELECT l.receiver_node, r.tensor, r.chunk, r.shape, r."values"
  FROM latest l JOIN r USING (update_id) WHERE r.is_float),
elems AS (
  SELECT t.receiver_node, t.tensor, t.chunk, unnest(m."values") AS v, generate_subscripts(m."values", 1) AS pos
  FROM template t JOIN members m
    ON m.receiver_node = t.receiver_node AND m.tensor = t.tensor AND m.chunk = t.chunk AND m.shape = t.shape
  WHERE t.is_float),
means AS (
  SELECT receiver_node, tensor, chunk, list(v ORDER BY pos) AS "values" FROM (
    SELECT receiver_node, tensor, chunk, pos, avg(v::DOUBLE)::FLOAT AS v FROM elems
    GROUP BY receiver_node, tensor, chunk, pos)
  GROUP BY receiver_node, tensor, chunk)
SELECT t.receiver_node, t.tensor, t.chunk, t.is_float, t.shape, m."values", NULL::BIGINT[] AS int_values, t.models
FROM template t JOIN means m USING (receiver_node, tensor, chunk) WHERE t.is_float
UNION ALL
SELECT receiver_node, tensor, chunk, is_float, shape, NULL::FLOAT[], int_values, models
FROM template WHERE NOT is_float
"""
