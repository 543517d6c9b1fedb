"""Reference SQL (DuckDB) for the contract reports, used by the tests."""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, networks_cte

_EPG_SUBNET_CTES = f"""
rel AS (
  SELECT env, batch, dn AS rel_dn, regexp_replace(dn, '/rsbd$', '') AS epg, {attr('tDn')} AS bd
  FROM objects WHERE class_name = 'fvRsBd'
),
sub AS (
  SELECT env, batch, regexp_replace(dn, '/subnet-.*$', '') AS owner, {attr('ip')} AS gateway
  FROM objects WHERE class_name = 'fvSubnet'
),
matched AS (
  SELECT r.env, r.batch, r.rel_dn, r.epg, r.bd, s.gateway
  FROM rel r JOIN sub s ON s.env = r.env AND s.batch = r.batch AND s.owner = r.epg
  UNION ALL
  SELECT r.env, r.batch, r.rel_dn, r.epg, r.bd, s.gateway
  FROM rel r JOIN sub s ON s.env = r.env AND s.batch = r.batch AND s.owner = r.bd
),
es_rows AS (
  SELECT env, batch, epg, bd, gateway FROM matched
  UNION ALL
  SELECT env, batch, epg, bd, NULL AS gateway FROM rel r
  WHERE NOT EXISTS (SELECT 1 FROM matched m
                    WHERE m.env = r.env AND m.batch = r.batch AND m.rel_dn = r.rel_dn)
),
{networks_cte('es_rows')},
es AS (
  SELECT es_rows.env, es_rows.batch, epg, bd, es_rows.gateway,
         coalesce(nets.subnet, '') AS subnet
  FROM es_rows LEFT JOIN nets ON nets.gateway = es_rows.gateway
)"""

_FILTER_CTE = f"""
filters AS (
  SELECT env, batch, regexp_replace(dn, '/subj-.*/rssubjFiltAtt-.*$', '') AS contract,
         {attr('tnVzFilterName')} AS filter, {attr('action')} AS action
  FROM objects WHERE class_name = 'vzRsSubjFiltAtt'
)"""

_PAIR_CTES = f"""
{_FILTER_CTE},
cons AS (
  SELECT env, batch, regexp_replace(dn, '/rscons-[^/]+$', '') AS consumer_epg, {attr('tDn')} AS contract
  FROM objects WHERE class_name = 'fvRsCons'
),
prov AS (
  SELECT env, batch, regexp_replace(dn, '/rsprov-[^/]+$', '') AS provider_epg, {attr('tDn')} AS contract
  FROM objects WHERE class_name = 'fvRsProv'
),
flist AS (
  SELECT env, batch, contract, string_agg(filter, ',' ORDER BY filter) AS filter
  FROM filters WHERE contract IS NOT NULL GROUP BY env, batch, contract
),
cp AS (
  SELECT coalesce(c.env, p.env) AS env, coalesce(c.batch, p.batch) AS batch,
         c.consumer_epg, coalesce(c.contract, p.contract) AS contract, p.provider_epg
  FROM cons c FULL OUTER JOIN prov p
    ON c.env = p.env AND c.batch = p.batch AND c.contract IS NOT DISTINCT FROM p.contract
),
pairs AS (
  SELECT coalesce(cp.env, f.env) AS env, coalesce(cp.batch, f.batch) AS batch,
         cp.consumer_epg, coalesce(cp.contract, f.contract) AS contract, cp.provider_epg, f.filter
  FROM cp FULL OUTER JOIN flist f
    ON cp.env = f.env AND cp.batch = f.batch AND cp.contract = f.contract
)"""

EPG_SUBNETS_SQL = f"""
WITH {OBJECTS_CTE},
{_EPG_SUBNET_CTES}
SELECT env, batch, epg, bd, gateway, subnet FROM es
"""

CONTRACT_FILTERS_SQL = f"""
WITH {OBJECTS_CTE},
{_FILTER_CTE}
SELECT env, batch, contract, filter, action FROM filters
"""

CONTRACT_PAIRS_SQL = f"""
WITH {OBJECTS_CTE},
{_PAIR_CTES}
SELECT env, batch, consumer_epg, contract, provider_epg, filter FROM pairs
"""

CONTRACT_SUBNET_MATRIX_SQL = f"""
WITH {OBJECTS_CTE},
{_EPG_SUBNET_CTES},
{_PAIR_CTES}
SELECT pairs.env, pairs.batch, pairs.contract, pairs.consumer_epg, c.subnet AS consumer_subnet,
       pairs.provider_epg, p.subnet AS provider_subnet, pairs.filter
FROM pairs
LEFT JOIN es c ON c.env = pairs.env AND c.batch = pairs.batch AND c.epg = pairs.consumer_epg
LEFT JOIN es p ON p.env = pairs.env AND p.batch = pairs.batch AND p.epg = pairs.provider_epg
"""
