"""Reference SQL (DuckDB) for the change-over-time reports, used by the tests."""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, raw_attr, whole_number

COUNTER_DELTAS_SQL = f"""
WITH {OBJECTS_CTE},
c AS (
  SELECT env, batch, regexp_replace(dn, '/dbgIfIn$', '') AS dn,
         {whole_number(attr('errors'))} AS e, {whole_number(attr('discards'))} AS d
  FROM objects WHERE class_name = 'rmonIfIn'
),
s AS (
  SELECT *, lag(batch) OVER w AS prev_batch, lag(e) OVER w AS pe, lag(d) OVER w AS pd
  FROM c WINDOW w AS (PARTITION BY env, dn ORDER BY batch)
)
SELECT env, dn, batch, prev_batch,
  CASE WHEN e IS NULL OR pe IS NULL THEN NULL WHEN e >= pe THEN e - pe ELSE e END AS errors_delta,
  CASE WHEN d IS NULL OR pd IS NULL THEN NULL WHEN d >= pd THEN d - pd ELSE d END AS discards_delta,
  coalesce(e < pe, false) OR coalesce(d < pd, false) AS reset
FROM s WHERE prev_batch IS NOT NULL
"""

SNAPSHOT_OBJECT_CHANGES_SQL = f"""
WITH {OBJECTS_CTE},
b AS (
  SELECT env, batch, lag(batch) OVER (PARTITION BY env ORDER BY batch) AS prev_batch
  FROM (SELECT DISTINCT env, batch FROM objects)
),
o AS (
  SELECT env, batch, class_name, dn,
         list_sort(map_entries(json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"'))) AS a
  FROM objects
),
cur AS (SELECT o.*, b.prev_batch FROM o JOIN b USING (env, batch) WHERE b.prev_batch IS NOT NULL),
prv AS (
  SELECT o.env, b.batch, b.prev_batch, o.class_name, o.dn, o.a
  FROM o JOIN b ON b.env = o.env AND b.prev_batch = o.batch
)
SELECT coalesce(cur.env, prv.env) AS env, coalesce(cur.batch, prv.batch) AS batch,
       coalesce(cur.prev_batch, prv.prev_batch) AS prev_batch,
       coalesce(cur.class_name, prv.class_name) AS class_name, coalesce(cur.dn, prv.dn) AS dn,
       CASE WHEN prv.dn IS NULL THEN 'added' WHEN cur.dn IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN prv
  ON cur.env = prv.env AND cur.batch = prv.batch AND cur.class_name = prv.class_name AND cur.dn = prv.dn
WHERE cur.dn IS NULL OR prv.dn IS NULL OR cur.a IS DISTINCT FROM prv.a
"""

_BINDINGS = f"""
bind AS (
  SELECT DISTINCT env, batch, regexp_replace(dn, '/rspathAtt-\\[topology/.*\\]\\]$', '') AS dn,
         {attr('tDn')} AS tDn, regexp_replace({attr('encap')}, '^vlan-', '') AS encap
  FROM objects WHERE class_name = 'fvRsPathAtt'
)"""

BINDING_CHURN_SQL = f"""
WITH {OBJECTS_CTE},
{_BINDINGS},
b AS (
  SELECT env, batch, lag(batch) OVER (PARTITION BY env ORDER BY batch) AS prev_batch
  FROM (SELECT DISTINCT env, batch FROM bind)
),
cur AS (SELECT bind.*, b.prev_batch FROM bind JOIN b USING (env, batch) WHERE b.prev_batch IS NOT NULL),
prv AS (SELECT bind.env, b.batch, b.prev_batch, bind.dn, bind.tDn, bind.encap
        FROM bind JOIN b ON b.env = bind.env AND b.prev_batch = bind.batch),
added AS (
  SELECT env, batch, prev_batch, dn, count(*) AS n FROM cur
  WHERE NOT EXISTS (SELECT 1 FROM prv WHERE prv.env = cur.env AND prv.batch = cur.batch
        AND prv.dn = cur.dn AND prv.tDn IS NOT DISTINCT FROM cur.tDn AND prv.encap IS NOT DISTINCT FROM cur.encap)
  GROUP BY ALL
),
removed AS (
  SELECT env, batch, prev_batch, dn, count(*) AS n FROM prv
  WHERE NOT EXISTS (SELECT 1 FROM cur WHERE prv.env = cur.env AND prv.batch = cur.batch
        AND prv.dn = cur.dn AND prv.tDn IS NOT DISTINCT FROM cur.tDn AND prv.encap IS NOT DISTINCT FROM cur.encap)
  GROUP BY ALL
)
SELECT coalesce(a.env, r.env) AS env, coalesce(a.batch, r.batch) AS batch,
       coalesce(a.prev_batch, r.prev_batch) AS prev_batch, coalesce(a.dn, r.dn) AS dn,
       coalesce(a.n, 0) AS added, coalesce(r.n, 0) AS removed
FROM added a FULL OUTER JOIN removed r
  ON a.env = r.env AND a.batch = r.batch AND a.dn = r.dn
"""

ENDPOINT_MOVES_SQL = f"""
WITH {OBJECTS_CTE},
s AS (
  SELECT env, batch, upper({raw_attr('mac')}) AS mac,
         min({{'epg': regexp_replace(dn, '/cep-[^/]+$', ''), 'path': {raw_attr('fabricPathDn')}}}) AS v
  FROM objects WHERE class_name = 'fvCEp' AND {raw_attr('mac')} IS NOT NULL
  GROUP BY ALL
),
q AS (
  SELECT env, mac, batch, v.epg AS epg, v.path AS path,
         lag(batch) OVER w AS prev_batch, lag(v.epg) OVER w AS prev_epg, lag(v.path) OVER w AS prev_path
  FROM s WINDOW w AS (PARTITION BY env, mac ORDER BY batch)
)
SELECT env, mac, batch, prev_batch, prev_epg, epg, prev_path, path FROM q
WHERE prev_batch IS NOT NULL
  AND (epg IS DISTINCT FROM prev_epg OR path IS DISTINCT FROM prev_path)
"""

PORT_STATE_CHANGES_SQL = f"""
WITH {OBJECTS_CTE},
s AS (
  SELECT env, regexp_replace(dn, '/phys$', '') AS dn, batch, {attr('operSt')} AS state
  FROM objects WHERE class_name = 'ethpmPhysIf'
),
q AS (
  SELECT *, lag(batch) OVER w AS prev_batch, lag(state) OVER w AS prev_state
  FROM s WINDOW w AS (PARTITION BY env, dn ORDER BY batch)
)
SELECT env, dn, batch, prev_batch, prev_state, state FROM q
WHERE prev_batch IS NOT NULL AND state IS DISTINCT FROM prev_state
"""

LATEST_SNAPSHOT_OBJECTS_SQL = f"""
WITH {OBJECTS_CTE},
l AS (SELECT env, max(batch) AS batch FROM objects GROUP BY env)
SELECT o.env, o.batch, class_name, dn,
       json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"') AS attributes
FROM objects o JOIN l USING (env, batch)
"""

CURRENT_STATE_UPSERT_SQL = f"""
WITH {OBJECTS_CTE},
l AS (SELECT env, max(batch) AS latest FROM objects GROUP BY env),
s AS (
  SELECT env, class_name, dn, arg_max(attributes, batch) AS a,
         min(batch) AS first_batch, max(batch) AS last_batch
  FROM objects GROUP BY ALL
)
SELECT s.env, class_name, dn, json_transform(a, '"MAP(VARCHAR, VARCHAR)"') AS attributes,
       first_batch, last_batch, last_batch = l.latest AS present
FROM s JOIN l USING (env)
"""
