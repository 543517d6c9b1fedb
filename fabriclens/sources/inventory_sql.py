"""Reference SQL (DuckDB) for the inventory checks, used by the tests."""

DEVICE_INVENTORY_CHECK_SQL = """
WITH d AS (
  SELECT environment, trim(ip) AS ip, username, password, device_type, tables,
         row_number() OVER (PARTITION BY environment, trim(ip), device_type
                            ORDER BY username, password) AS rk
  FROM fabric_devices
)
SELECT environment, ip, device_type, tables,
  CASE WHEN device_type IS NULL THEN 'missing_type'
       WHEN device_type NOT IN ('cisco_apic', 'f5_ltm', 'cisco_mso') THEN 'unknown_type'
       WHEN tables NOT IN (SELECT catalog FROM class_catalog) THEN 'unknown_catalog'
       WHEN environment = '' OR contains(environment, '_') THEN 'bad_environment'
       WHEN rk > 1 THEN 'duplicate'
       ELSE 'ok' END AS status
FROM d
"""

CATALOG_CHECK_SQL = """
SELECT catalog, key, count(*) AS entries,
  CASE WHEN bool_and(coalesce(remove_properties_flag = 1, false))
       THEN list_sort(list_distinct(flatten(coalesce(
              list(remove_properties) FILTER (WHERE remove_properties IS NOT NULL), []))))
       ELSE []::VARCHAR[] END AS drop,
  count(*) > 1 AS repeated
FROM class_catalog GROUP BY catalog, key
"""

REQUEST_MANIFEST_SQL = """
SELECT DISTINCT d.environment, trim(d.ip) AS ip, d.device_type, c.key AS class_key,
  CASE WHEN d.device_type = 'cisco_mso' THEN c.uri END AS uri,
  CASE WHEN d.device_type = 'cisco_mso' THEN c.tenants_id END AS tenants_id
FROM fabric_devices d JOIN class_catalog c ON c.catalog = d.tables
WHERE d.device_type IN ('cisco_apic', 'f5_ltm', 'cisco_mso')
"""
