"""Reference SQL (DuckDB) for access rules, drift between environments and the archive, used by the tests."""

from fabriclens.plans.contracts_sql import CONTRACT_SUBNET_MATRIX_SQL, CONTRACT_FILTERS_SQL
from fabriclens.plans.quality_sql import DROP_PROPERTIES_SQL
from fabriclens.plans.snapshot_sql import OBJECTS_CTE

_RULES_CTE = f"""
rules AS (
  SELECT DISTINCT env, batch, m.contract, consumer_subnet, provider_subnet, f.filter, f.action
  FROM ({CONTRACT_SUBNET_MATRIX_SQL}) m JOIN ({CONTRACT_FILTERS_SQL}) f USING (env, batch)
  WHERE m.contract = f.contract AND consumer_subnet <> '' AND provider_subnet <> '' AND f.filter IS NOT NULL
)"""

ACCESS_RULE_CHANGES_SQL = f"""
WITH {OBJECTS_CTE},
{_RULES_CTE},
steps AS (
  SELECT env, batch, lag(batch) OVER (PARTITION BY env ORDER BY batch) AS prev_batch
  FROM (SELECT DISTINCT env, batch FROM objects)
),
r AS (SELECT DISTINCT env, batch, consumer_subnet, provider_subnet, filter, action FROM rules),
now AS (SELECT env, s.batch, prev_batch, consumer_subnet, provider_subnet, filter, action
        FROM steps s JOIN r USING (env, batch) WHERE prev_batch IS NOT NULL),
before AS (SELECT s.env, s.batch, prev_batch, consumer_subnet, provider_subnet, filter, action
           FROM steps s JOIN r ON r.env = s.env AND r.batch = s.prev_batch)
SELECT *, 'added' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
"""

CONTRACT_REMOVAL_IMPACT_SQL = f"""
WITH {OBJECTS_CTE},
{_RULES_CTE},
shared AS (
  SELECT *, count(*) OVER (PARTITION BY env, batch, consumer_subnet, provider_subnet, filter, action) AS n FROM rules
),
contracts AS (SELECT DISTINCT env, batch, contract FROM ({CONTRACT_SUBNET_MATRIX_SQL}) WHERE contract IS NOT NULL)
SELECT env, batch, contract, count(n) AS rules, count(*) FILTER (WHERE n = 1) AS only_here
FROM contracts LEFT JOIN shared USING (env, batch, contract) GROUP BY env, batch, contract
"""

ENVIRONMENT_DRIFT_SQL = f"""
WITH {OBJECTS_CTE},
latest AS (SELECT env, max(batch) AS batch FROM objects GROUP BY env),
pruned AS (
  SELECT env, batch, class_name, dn, list_sort(map_entries(attributes)) AS a
  FROM ({DROP_PROPERTIES_SQL}) JOIN latest USING (env, batch)
  WHERE starts_with(dn, 'uni/') AND class_name <> 'fvCEp'
),
maps AS (SELECT class_name, dn, a, count(*) AS n, min(env) AS smallest FROM pruned GROUP BY ALL),
norms AS (
  SELECT class_name, dn, first(a ORDER BY n DESC, smallest) AS norm FROM maps
  GROUP BY class_name, dn HAVING sum(n) * 2 > (SELECT count(*) FROM latest)
)
SELECT l.env, l.batch, n.class_name, n.dn, CASE WHEN p.a IS NULL THEN 'missing' ELSE 'different' END AS status,
       CASE WHEN p.a IS NOT NULL THEN array_to_string(list_sort(list_distinct(list_transform(
         list_filter(p.a, lambda x: NOT list_contains(norm, x)) || list_filter(norm, lambda x: NOT list_contains(p.a, x)),
         lambda x: x.key))), ',') END AS differs
FROM norms n CROSS JOIN latest l
LEFT JOIN pruned p ON p.env = l.env AND p.class_name = n.class_name AND p.dn = n.dn
WHERE p.a IS DISTINCT FROM n.norm
"""

SNAPSHOT_ARCHIVE_SQL = f"""
WITH {OBJECTS_CTE},
numbered AS (
  SELECT env, class_name, dn, batch, list_sort(map_entries(json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"'))) AS a,
         dense_rank() OVER (PARTITION BY env ORDER BY batch) AS k
  FROM objects
),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY env, class_name, dn, a ORDER BY k) AS run FROM numbered)
SELECT env, class_name, dn, min(batch) AS first_batch, max(batch) AS last_batch, map_from_entries(a) AS attributes
FROM runs GROUP BY env, class_name, dn, a, run
"""
