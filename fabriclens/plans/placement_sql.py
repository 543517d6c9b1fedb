"""Reference SQL (DuckDB) for the placement of endpoints and VLANs, used by the tests."""

from fabriclens.plans.contracts_sql import CONTRACT_PAIRS_SQL
from fabriclens.plans.interfaces_sql import INTERFACE_INVENTORY_SQL, LEAF_VLANS_SQL, STATIC_BINDINGS_SQL
from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr

_ENDPOINTS_CTE = f"""
eps AS (
  SELECT env, batch, dn, regexp_replace(dn, '/cep-[^/]+$', '') AS epg, {attr('mac')} AS mac, {attr('ip')} AS ip,
         {attr('encap')} AS encap, {attr('fabricPathDn')} AS path
  FROM objects WHERE class_name = 'fvCEp'
)"""

SWITCH_OUTAGE_IMPACT_SQL = f"""
WITH {OBJECTS_CTE},
{_ENDPOINTS_CTE},
hung AS (SELECT *, TRY_CAST(nullif(regexp_extract(path, '/paths-([0-9]+)/', 1), '') AS BIGINT) AS node FROM eps),
totals AS (SELECT env, batch, epg, count(*) AS endpoints FROM hung GROUP BY ALL),
pairs AS (
  SELECT env, batch, provider_epg AS epg, count(DISTINCT consumer_epg) AS dependents
  FROM ({CONTRACT_PAIRS_SQL}) WHERE contract IS NOT NULL AND consumer_epg <> provider_epg GROUP BY ALL
)
SELECT env, batch, node, epg, endpoints, count(*) AS cut, count(*) = endpoints AS down, coalesce(dependents, 0) AS dependents
FROM hung JOIN totals USING (env, batch, epg) LEFT JOIN pairs USING (env, batch, epg)
WHERE node IS NOT NULL GROUP BY env, batch, node, epg, endpoints, dependents
"""

VLAN_DEPLOYMENT_CHECK_SQL = f"""
WITH b AS (
  SELECT *, regexp_extract_all(regexp_extract(tDn, '/(prot)?paths-[0-9-]+/'), '[0-9]+') AS nodes FROM ({STATIC_BINDINGS_SQL})
),
wanted AS (
  SELECT env, batch, TRY_CAST(unnest(nodes) AS BIGINT) AS node, dn AS epg, encap AS vlan,
         coalesce(instrImedcy = 'immediate', false) AS imm FROM b
),
deployed AS (
  SELECT env, batch, TRY_CAST(nullif(regexp_extract(dn, '.*node-([0-9]+)', 1), '') AS BIGINT) AS node, epgDn AS epg,
         regexp_replace(encap, '^vlan-', '') AS vlan FROM ({LEAF_VLANS_SQL})
),
both_sides AS (
  SELECT *, 1 AS w, 0 AS d FROM wanted UNION ALL SELECT *, false, 0, 1 FROM deployed
)
SELECT env, batch, node, epg, vlan,
       CASE WHEN max(w) + max(d) = 2 THEN 'ok' WHEN max(w) = 1 THEN 'missing' ELSE 'unexpected' END AS status,
       bool_or(imm) AS immediate
FROM both_sides WHERE node IS NOT NULL AND epg IS NOT NULL AND vlan IS NOT NULL GROUP BY env, batch, node, epg, vlan
"""

ENDPOINT_LOCATIONS_SQL = rf"""
WITH {OBJECTS_CTE},
{_ENDPOINTS_CTE},
ports AS (
  SELECT env, batch, dn AS port_dn, any_value(descr) AS descr, any_value(operSt) AS "operSt",
         string_agg(DISTINCT _policyGrp, ',' ORDER BY _policyGrp) AS "_policyGrp"
  FROM ({INTERFACE_INVENTORY_SQL}) GROUP BY ALL
),
placed AS (
  SELECT *, CASE WHEN regexp_matches(path, '^topology/pod-[0-9]+/paths-[0-9]+/pathep-\[.*\]$')
    THEN regexp_replace(path, '^(topology/pod-[0-9]+)/paths-([0-9]+)/pathep-\[(.*)\]$', '\1/node-\2/sys/phys-[\3]') END AS port_dn
  FROM eps
)
SELECT env, batch, dn, epg, mac, nullif(ip, '0.0.0.0') AS ip, regexp_replace(encap, '^vlan-', '') AS vlan,
       nullif(regexp_extract(path, '/(?:prot)?paths-([0-9]+(?:-[0-9]+)?)/', 1), '') AS node,
       nullif(regexp_extract(path, 'pathep-\[(.*)\]', 1), '') AS port, descr, "operSt", "_policyGrp"
FROM placed LEFT JOIN ports USING (env, batch, port_dn)
"""
