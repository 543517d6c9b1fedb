"""Reference SQL (DuckDB) for the fabric health reports, used by the tests."""

from fabriclens.plans.interfaces_sql import (_BINDINGS_CTE, _ERRORS_CTE, _PROFILES_CTE,
                                             INTERFACE_INVENTORY_SQL, NODE_INVENTORY_SQL)
from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, raw_attr, whole_number

_NODE = "CASE WHEN regexp_matches({0}, 'node-[0-9]+') THEN regexp_extract({0}, '.*node-([0-9]+)', 1) END"

_OPTICS_CTE = f"""
optics AS (
  SELECT env, batch, regexp_replace(dn, '/phys/fcot$', '') AS dn,
         {attr('guiCiscoEID')} AS guiCiscoEID, {attr('guiName')} AS guiName, {attr('guiSN')} AS guiSN
  FROM objects WHERE class_name = 'ethpmFcot'
)"""

OPTIC_INVENTORY_SUMMARY_SQL = f"""
WITH {OBJECTS_CTE},
{_OPTICS_CTE}
SELECT env, batch, guiCiscoEID, guiName, count(*) AS optics, count(DISTINCT guiSN) AS serials
FROM optics GROUP BY ALL
"""

DUPLICATE_OPTIC_SERIALS_SQL = f"""
WITH {OBJECTS_CTE},
{_OPTICS_CTE}
SELECT env, batch, guiSN, count(DISTINCT dn) AS ports,
       string_agg(DISTINCT dn, ',' ORDER BY dn) AS port_list
FROM optics WHERE guiSN IS NOT NULL GROUP BY ALL HAVING count(DISTINCT dn) > 1
"""

NODE_HARDWARE_HEALTH_SQL = f"""
WITH {OBJECTS_CTE},
p AS (SELECT env, batch, {_NODE.format('dn')} AS node, {raw_attr('operSt')} AS st
      FROM objects WHERE class_name = 'eqptPsu')
SELECT env, batch, node, count(*) AS psus,
       count(*) FILTER (WHERE st IS NULL OR st <> 'ok') AS not_ok,
       string_agg(DISTINCT st, ',' ORDER BY st) FILTER (WHERE st IS NOT NULL AND st <> 'ok') AS states
FROM p GROUP BY ALL
"""

FAULT_SUMMARY_SQL = f"""
WITH {OBJECTS_CTE}
SELECT env, batch, {attr('severity')} AS severity, {attr('code')} AS code, count(*) AS faults,
       count(DISTINCT regexp_replace(dn, '/fault-[^/]+$', '')) AS ports
FROM objects WHERE class_name = 'faultInst' GROUP BY ALL
"""

SOFTWARE_VERSION_DRIFT_SQL = f"""
WITH n AS ({NODE_INVENTORY_SQL}),
s AS (SELECT * FROM n WHERE role IN ('leaf', 'spine')),
c AS (SELECT env, batch, version, count(*) AS k FROM s WHERE version IS NOT NULL GROUP BY ALL),
m AS (SELECT env, batch, arg_max(version, (k, version)) AS majority FROM c GROUP BY ALL)
SELECT s.env, s.batch, dn, name, version, majority
FROM s LEFT JOIN m USING (env, batch)
WHERE version IS NULL OR version IS DISTINCT FROM majority
"""

ERROR_PORT_RANKING_SQL = f"""
WITH {OBJECTS_CTE},
{_ERRORS_CTE},
r AS (SELECT env, batch, dn, _inErrors,
             row_number() OVER (PARTITION BY env, batch ORDER BY _inErrors DESC, dn) AS rank
      FROM errs WHERE _inErrors > 0)
SELECT env, batch, rank::INTEGER AS rank, dn, _inErrors FROM r WHERE rank <= 10
"""

NODE_ERROR_SUMMARY_SQL = f"""
WITH {OBJECTS_CTE},
{_ERRORS_CTE}
SELECT env, batch, {_NODE.format('dn')} AS node, count(*) AS ports,
       count(*) FILTER (WHERE _haveError) AS error_ports,
       coalesce(sum(_inErrors), 0)::BIGINT AS in_errors,
       coalesce(sum(_inDiscards), 0)::BIGINT AS in_discards
FROM errs GROUP BY ALL
"""

VLAN_CONFLICTS_SQL = f"""
WITH {OBJECTS_CTE},
l AS (SELECT env, batch, {_NODE.format('dn')} AS node, {attr('encap')} AS encap, {attr('epgDn')} AS epg
      FROM objects WHERE class_name = 'vlanCktEp')
SELECT env, batch, node, encap, count(DISTINCT epg) AS epgs,
       string_agg(DISTINCT epg, ',' ORDER BY epg) AS epg_list
FROM l WHERE encap IS NOT NULL AND epg IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT epg) > 1
"""

POLICY_GROUP_COVERAGE_SQL = f"""
WITH inv AS ({INTERFACE_INVENTORY_SQL}),
p AS (SELECT env, batch, _nodeid, dn, count(*) AS r, bool_or(_policyGrp IS NOT NULL) AS c
      FROM inv GROUP BY ALL)
SELECT env, batch, _nodeid, count(*) AS ports, count(*) FILTER (WHERE c) AS covered,
       count(*) - count(*) FILTER (WHERE c) AS uncovered, count(*) FILTER (WHERE r > 1) AS repeated
FROM p GROUP BY ALL
"""

_PORT_RE = r"^topology/pod-([^/]+)/node-([^/]+)/sys/phys-\[(.*)\]$"

UNUSED_PORTS_SQL = f"""
WITH {OBJECTS_CTE},
ports AS (
  SELECT env, batch, dn, regexp_extract(dn, '{_PORT_RE}', 2) AS node,
         regexp_extract(dn, '{_PORT_RE}', 3) AS port,
         'topology/pod-' || regexp_extract(dn, '{_PORT_RE}', 1) || '/paths-'
           || regexp_extract(dn, '{_PORT_RE}', 2) || '/pathep-[' || regexp_extract(dn, '{_PORT_RE}', 3) || ']' AS path
  FROM objects WHERE class_name = 'l1PhysIf' AND {raw_attr('adminSt')} = 'up'
    AND regexp_matches(dn, '{_PORT_RE}')
),
down AS (SELECT env, batch, dn, {raw_attr('operStQual')} AS q FROM objects
         WHERE class_name = 'ethpmPhysIf' AND {raw_attr('operSt')} = 'down')
SELECT p.env, p.batch, p.dn, node, port, d.q AS operStQual
FROM ports p JOIN down d ON d.env = p.env AND d.batch = p.batch AND d.dn = p.dn || '/phys'
WHERE NOT EXISTS (SELECT 1 FROM objects b WHERE b.class_name = 'fvRsPathAtt' AND b.env = p.env
                  AND b.batch = p.batch AND {raw_attr('tDn', 'b.attributes')} = p.path)
  AND NOT EXISTS (SELECT 1 FROM objects e WHERE e.class_name = 'fvCEp' AND e.env = p.env
                  AND e.batch = p.batch AND {raw_attr('fabricPathDn', 'e.attributes')} = p.path)
"""

EPG_PORT_FOOTPRINT_SQL = f"""
WITH {OBJECTS_CTE},
{_BINDINGS_CTE},
n AS (
  SELECT env, batch, dn, unnest(list_filter([
      nullif(regexp_extract(tDn, '/paths-([0-9]+)/', 1), ''),
      nullif(regexp_extract(tDn, '/protpaths-([0-9]+)-([0-9]+)/', 1), ''),
      nullif(regexp_extract(tDn, '/protpaths-([0-9]+)-([0-9]+)/', 2), '')], lambda x: x IS NOT NULL)) AS node
  FROM bindings WHERE tDn IS NOT NULL
),
nn AS (SELECT env, batch, dn, count(DISTINCT node) AS nodes FROM n GROUP BY ALL)
SELECT b.env, b.batch, b.dn, count(DISTINCT tDn) AS paths, coalesce(any_value(nn.nodes), 0) AS nodes,
       count(DISTINCT encap) AS vlans
FROM bindings b LEFT JOIN nn USING (env, batch, dn)
WHERE b.dn IS NOT NULL GROUP BY b.env, b.batch, b.dn
"""
