"""Reference SQL (DuckDB) for the policy hygiene reports, used by the tests."""

from fabriclens.plans.contracts_sql import _EPG_SUBNET_CTES, _PAIR_CTES
from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr

EPGS_WITHOUT_CONTRACTS_SQL = f"""
WITH {OBJECTS_CTE},
parties AS (
  SELECT env, batch, regexp_replace(dn, '/rscons-[^/]+$', '') AS epg
  FROM objects WHERE class_name = 'fvRsCons' AND {attr('tDn')} IS NOT NULL
  UNION ALL
  SELECT env, batch, regexp_replace(dn, '/rsprov-[^/]+$', '') AS epg
  FROM objects WHERE class_name = 'fvRsProv' AND {attr('tDn')} IS NOT NULL
),
bd AS (
  SELECT env, batch, regexp_replace(dn, '/rsbd$', '') AS epg, {attr('tDn')} AS bd
  FROM objects WHERE class_name = 'fvRsBd'
)
SELECT e.env, e.batch, e.dn AS epg, bd.bd
FROM objects e
LEFT JOIN bd ON bd.env = e.env AND bd.batch = e.batch AND bd.epg = e.dn
WHERE e.class_name = 'fvAEPg'
  AND NOT EXISTS (SELECT 1 FROM parties p
                  WHERE p.env = e.env AND p.batch = e.batch AND p.epg = e.dn)
"""

ONE_SIDED_CONTRACTS_SQL = f"""
WITH {OBJECTS_CTE},
{_PAIR_CTES},
contracts AS (
  SELECT env, batch, contract FROM cons WHERE contract IS NOT NULL
  UNION SELECT env, batch, contract FROM prov WHERE contract IS NOT NULL
  UNION SELECT env, batch, contract FROM filters WHERE contract IS NOT NULL
),
counted AS (
  SELECT k.env, k.batch, k.contract,
    (SELECT count(DISTINCT consumer_epg) FROM cons c
      WHERE c.env = k.env AND c.batch = k.batch AND c.contract = k.contract) AS consumers,
    (SELECT count(DISTINCT provider_epg) FROM prov p
      WHERE p.env = k.env AND p.batch = k.batch AND p.contract = k.contract) AS providers,
    (SELECT count(*) FROM filters f
      WHERE f.env = k.env AND f.batch = k.batch AND f.contract = k.contract) AS filters
  FROM contracts k
)
SELECT env, batch, contract, consumers, providers, filters FROM counted
WHERE consumers = 0 OR providers = 0 OR filters = 0
"""

CONTRACT_FANOUT_SQL = f"""
WITH {OBJECTS_CTE},
{_EPG_SUBNET_CTES},
{_PAIR_CTES},
matrix AS (
  SELECT pairs.env, pairs.batch, pairs.contract
  FROM pairs
  LEFT JOIN es c ON c.env = pairs.env AND c.batch = pairs.batch AND c.epg = pairs.consumer_epg
  LEFT JOIN es p ON p.env = pairs.env AND p.batch = pairs.batch AND p.epg = pairs.provider_epg
),
m AS (SELECT env, batch, contract, count(*) AS matrix_rows FROM matrix
      WHERE contract IS NOT NULL GROUP BY ALL),
pc AS (SELECT env, batch, contract, count(DISTINCT consumer_epg) AS consumers,
              count(DISTINCT provider_epg) AS providers, count(*) AS pairs
       FROM pairs WHERE contract IS NOT NULL GROUP BY ALL)
SELECT pc.env, pc.batch, pc.contract, pc.consumers, pc.providers, pc.pairs, m.matrix_rows
FROM pc JOIN m ON m.env = pc.env AND m.batch = pc.batch AND m.contract = pc.contract
"""

EPG_REACHABILITY_SQL = f"""
WITH RECURSIVE {OBJECTS_CTE},
{_PAIR_CTES},
e AS (
  SELECT DISTINCT env, batch, consumer_epg AS src, provider_epg AS dst FROM pairs
  WHERE consumer_epg IS NOT NULL AND provider_epg IS NOT NULL AND consumer_epg <> provider_epg
),
r(env, batch, src, dst, hops) USING KEY (env, batch, src, dst) AS (
  SELECT env, batch, src, dst, 1 FROM e
  UNION
  SELECT DISTINCT r.env, r.batch, r.src, e.dst, r.hops + 1
  FROM r JOIN e ON e.env = r.env AND e.batch = r.batch AND e.src = r.dst
  WHERE r.src <> e.dst
    AND NOT EXISTS (SELECT 1 FROM recurring.r k
                    WHERE k.env = r.env AND k.batch = r.batch AND k.src = r.src AND k.dst = e.dst)
)
SELECT env, batch, src, dst, hops::INTEGER AS hops FROM r
"""
