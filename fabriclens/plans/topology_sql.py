"""Reference SQL (DuckDB) for the topology reports, used by the tests."""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, raw_attr, whole_number

_TOPOLOGY_CTES = f"""
{OBJECTS_CTE},
sys AS (
  SELECT env, batch, {raw_attr('name')} AS name, {whole_number(raw_attr('id'))} AS node
  FROM objects WHERE class_name = 'topSystem'
),
names AS (
  SELECT env, batch, name, min(node) AS node FROM sys WHERE name IS NOT NULL
  GROUP BY env, batch, name HAVING count(*) = 1
),
adj AS (
  SELECT env, batch, dn,
         nullif(regexp_extract(dn, '.*node-([0-9]+)', 1), '') AS node,
         CASE WHEN regexp_matches(dn, 'if-\\[[^\\]]*\\]')
              THEN regexp_extract(dn, 'if-\\[([^\\]]*)\\]', 1) END AS interface,
         {attr('sysName')} AS neighbor, {attr('mgmtIp')} AS mgmtIp, {attr('portIdV')} AS portIdV
  FROM objects WHERE class_name = 'lldpAdjEp'
),
lldp AS (
  SELECT a.env, a.batch, a.dn, a.node, a.interface, a.neighbor, n.node AS neighbor_node,
         a.mgmtIp, a.portIdV
  FROM adj a LEFT JOIN names n ON n.env = a.env AND n.batch = a.batch AND n.name = a.neighbor
)"""

LLDP_NEIGHBORS_SQL = f"""
WITH {_TOPOLOGY_CTES}
SELECT env, batch, dn, node, interface, neighbor, neighbor_node, mgmtIp, portIdV FROM lldp
"""

FABRIC_TOPOLOGY_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TOPOLOGY_CTES},
nodes AS (SELECT DISTINCT env, batch, node FROM sys WHERE node IS NOT NULL),
e1 AS (
  SELECT env, batch, node::BIGINT AS a, neighbor_node AS b FROM lldp
  WHERE node IS NOT NULL AND neighbor_node IS NOT NULL
),
e AS (
  SELECT DISTINCT x.env, x.batch, x.a, x.b FROM (
    SELECT env, batch, a, b FROM e1 UNION ALL SELECT env, batch, b, a FROM e1) x
  JOIN nodes na ON na.env = x.env AND na.batch = x.batch AND na.node = x.a
  JOIN nodes nb ON nb.env = x.env AND nb.batch = x.batch AND nb.node = x.b
  WHERE x.a <> x.b
),
reach(env, batch, node, other) USING KEY (env, batch, node, other) AS (
  SELECT env, batch, node, node FROM nodes
  UNION
  SELECT DISTINCT r.env, r.batch, r.node, e.b
  FROM reach r JOIN e ON e.env = r.env AND e.batch = r.batch AND e.a = r.other
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach k
                    WHERE k.env = r.env AND k.batch = r.batch AND k.node = r.node AND k.other = e.b)
),
comp AS (SELECT env, batch, node, min(other) AS component FROM reach GROUP BY ALL)
SELECT env, batch, node, component,
       count(*) OVER (PARTITION BY env, batch, component) AS size
FROM comp
"""
