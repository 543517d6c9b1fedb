"""Reference SQL (DuckDB) for the data-quality checks, used by the tests."""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, SNAPSHOT_RE, attr

SNAPSHOT_DISCOVERY_SQL = f"""
SELECT snapshot, regexp_matches(snapshot, '{SNAPSHOT_RE}') AS accepted,
       CASE WHEN regexp_matches(snapshot, '{SNAPSHOT_RE}') THEN regexp_extract(snapshot, '{SNAPSHOT_RE}', 1) END AS env,
       CASE WHEN regexp_matches(snapshot, '{SNAPSHOT_RE}') THEN regexp_extract(snapshot, '{SNAPSHOT_RE}', 2) END AS batch,
       count(*) AS objects, count(DISTINCT class_name) AS classes
FROM fabric_objects GROUP BY snapshot
"""

DUPLICATE_OBJECTS_SQL = """
SELECT snapshot, class_name, dn, count(*) AS copies,
       count(DISTINCT (attributes, collected_at)) AS versions,
       count(DISTINCT (attributes, collected_at)) = 1 AS identical
FROM fabric_objects GROUP BY snapshot, class_name, dn HAVING count(*) > 1
"""

LATE_COLLECTED_OBJECTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT regexp_extract(snapshot, '{SNAPSHOT_RE}', 1) AS env,
         regexp_extract(snapshot, '{SNAPSHOT_RE}', 2) AS batch,
         class_name, dn, attributes, collected_at
  FROM fabric_objects WHERE regexp_matches(snapshot, '{SNAPSHOT_RE}')
),
d AS (
  SELECT *, epoch_us(collected_at) - epoch_us(strptime(batch || ' +0000', '%Y%m%d_%H%M %z')) AS us FROM r
)
SELECT env, batch, class_name, dn, collected_at, floor(us / 60000000)::BIGINT AS delay_minutes
FROM d WHERE us > 3600000000
"""

CLASS_ATTRIBUTES_SQL = f"""
WITH {OBJECTS_CTE},
e AS (
  SELECT env, batch, class_name, unnest(map_entries(json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"'))) AS kv
  FROM objects
)
SELECT class_name, kv.key AS attribute, count(*) AS objects,
       count(*) FILTER (WHERE kv.value = '') AS blanks,
       count(DISTINCT (env, batch)) AS snapshots
FROM e GROUP BY class_name, kv.key
"""

DROP_PROPERTIES_SQL = f"""
WITH {OBJECTS_CTE},
d AS (
  SELECT key, list_distinct(flatten(list(remove_properties))) AS drop
  FROM class_catalog WHERE catalog = 'fabric_classes.json' AND remove_properties_flag = 1
  GROUP BY key
),
m AS (SELECT o.*, json_transform(attributes, '"MAP(VARCHAR, VARCHAR)"') AS a, d.drop
      FROM objects o LEFT JOIN d ON d.key = o.class_name)
SELECT env, batch, class_name, dn,
  CASE WHEN drop IS NULL THEN a
       ELSE map_from_entries(list_filter(map_entries(a), lambda x: NOT list_contains(drop, x.key))) END AS attributes
FROM m
"""

BROKEN_REFERENCES_SQL = rf"""
WITH {OBJECTS_CTE},
rel AS (
  SELECT env, batch, class_name, dn,
    CASE WHEN class_name = 'vlanCktEp' THEN {attr('epgDn')} WHEN class_name = 'fvCEp' THEN {attr('fabricPathDn')}
         ELSE {attr('tDn')} END AS target,
    CASE class_name WHEN 'fvRsBd' THEN 'fvBD' WHEN 'vlanCktEp' THEN 'fvAEPg' WHEN 'infraRsAccBaseGrp' THEN 'infraAccBndlGrp'
         WHEN 'fvRsCons' THEN 'vzBrCP' WHEN 'fvRsProv' THEN 'vzBrCP' ELSE 'l1PhysIf' END AS target_class
  FROM objects
  WHERE class_name IN ('fvRsBd', 'fvRsCons', 'fvRsProv', 'vlanCktEp', 'infraRsAccBaseGrp', 'fvRsPathAtt', 'fvCEp')
),
aimed AS (
  SELECT *, CASE WHEN target_class = 'l1PhysIf' THEN regexp_replace(target,
      '^(topology/pod-[0-9]+)/paths-([0-9]+)/pathep-\[(.*)\]$', '\1/node-\2/sys/phys-[\3]') ELSE target END AS target_dn
  FROM rel
  WHERE target IS NULL
     OR CASE target_class WHEN 'l1PhysIf' THEN regexp_matches(target, '^topology/pod-[0-9]+/paths-[0-9]+/pathep-\[.*\]$')
                          WHEN 'infraAccBndlGrp' THEN starts_with(target, 'uni/infra/funcprof/accbundle-') ELSE true END
)
SELECT env, batch, class_name, dn, target, CASE WHEN target IS NULL THEN 'blank' ELSE 'missing' END AS status
FROM aimed a
WHERE NOT EXISTS (SELECT 1 FROM objects o WHERE o.env = a.env AND o.batch = a.batch
                  AND o.class_name = a.target_class AND o.dn = a.target_dn)
"""
