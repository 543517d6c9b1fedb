"""Reference SQL (DuckDB) for the collection reports, used by the tests."""

from fabriclens.sources.responses_sql import (ENVELOPES_CTE, FLATTEN_IMDATA_SQL, FLATTEN_ITEMS_SQL,
                                              FLATTEN_KEYED_SQL, FLATTEN_TENANT_SQL)

COLLECTION_STATUS_SQL = f"""
WITH {ENVELOPES_CTE}
SELECT environment, device_ip, device_type, run_stamp,
       count(*) AS responses,
       count(*) FILTER (WHERE failed) AS failures,
       count(*) FILTER (WHERE mismatch) AS mismatches,
       count(*) FILTER (WHERE failed) = 0 AS usable,
       arg_min(error, response_id) FILTER (WHERE failed) AS first_error
FROM checked GROUP BY environment, device_ip, device_type, run_stamp
"""

LTM_VIRTUAL_SERVERS_SQL = f"""
WITH {ENVELOPES_CTE},
it AS (
  SELECT environment, run_stamp, response_id, i::INTEGER AS position,
         json_extract(lst, '$[' || i || ']') AS item
  FROM checked, range(json_array_length(lst)::BIGINT) t(i)
  WHERE device_type = 'f5_ltm' AND class_key = 'virtual' AND NOT fetch_failed
    AND json_type(lst) = 'ARRAY'
)
SELECT environment, run_stamp, response_id, position,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.partition') AS partition,
       json_extract_string(item, '$.destination') AS destination,
       CASE WHEN json_type(json_extract(item, '$.enabled')) = 'BOOLEAN'
            THEN json_extract(item, '$.enabled')::BOOLEAN END AS enabled,
       json_extract_string(item, '$.poolReference.link') AS pool
FROM it
"""

COLLECT_SNAPSHOTS_SQL = f"""
WITH {ENVELOPES_CTE},
runs AS (
  SELECT environment, device_ip, device_type, run_stamp,
         bool_or(failed OR tenant_missing) AS run_failed
  FROM checked GROUP BY ALL
),
good AS (
  SELECT c.* FROM checked c JOIN runs USING (environment, device_ip, device_type, run_stamp)
  WHERE NOT run_failed
),
src AS (
  SELECT *, CASE WHEN device_type = 'cisco_mso' AND tenants_id IS NOT NULL THEN tenant_lst
                 ELSE lst END AS l
  FROM good WHERE device_type IN ('cisco_apic', 'f5_ltm', 'cisco_mso')
),
el AS (
  SELECT environment, device_ip, device_type, class_key, run_stamp, i::INTEGER AS position,
         CASE WHEN device_type = 'cisco_apic'
              THEN json_extract(l, '$[' || i || ']."' || class_key || '".attributes')
              ELSE json_extract(l, '$[' || i || ']') END AS a
  FROM src, range(json_array_length(l)::BIGINT) t(i)
),
drops AS (
  SELECT d.environment, trim(d.ip) AS ip, c.key AS class_key,
         list_distinct(flatten(list(c.remove_properties))) AS drop
  FROM (SELECT DISTINCT environment, ip, tables FROM fabric_devices) d
  JOIN class_catalog c ON c.catalog = d.tables AND c.remove_properties_flag = 1
  GROUP BY ALL
),
m AS (
  SELECT el.*, json_transform(a, '"MAP(VARCHAR, VARCHAR)"') AS attrs, drops.drop
  FROM el LEFT JOIN drops
    ON drops.environment = el.environment AND drops.ip = trim(el.device_ip)
   AND drops.class_key = el.class_key
)
SELECT environment AS env, run_stamp AS batch, device_type, class_key, position,
       json_extract_string(a, '$.dn') AS dn,
       CASE WHEN drop IS NULL THEN attrs
            ELSE map_from_entries(list_filter(map_entries(attrs), lambda x: NOT list_contains(drop, x.key)))
       END AS attributes
FROM m
"""

DROP_LIST_CHECK_SQL = f"""
WITH flat AS (
  SELECT response_id, class_key, map_keys(attributes) AS names FROM ({FLATTEN_IMDATA_SQL})
  UNION ALL SELECT response_id, class_key, map_keys(fields) FROM ({FLATTEN_ITEMS_SQL})
  UNION ALL SELECT response_id, class_key, map_keys(fields) FROM ({FLATTEN_KEYED_SQL})
  UNION ALL SELECT response_id, class_key, map_keys(fields) FROM ({FLATTEN_TENANT_SQL})
),
o AS (
  SELECT d.catalog, flat.class_key AS key, names
  FROM flat JOIN (SELECT DISTINCT response_id, environment, trim(device_ip) AS ip FROM api_responses) r USING (response_id)
  JOIN (SELECT DISTINCT environment, trim(ip) AS ip, tables AS catalog FROM fabric_devices) d USING (environment, ip)
),
listed AS (
  SELECT catalog, key, property, coalesce(bool_or(remove_properties_flag = 1), false) AS active
  FROM (SELECT *, unnest(remove_properties) AS property FROM class_catalog) WHERE property IS NOT NULL GROUP BY ALL
)
SELECT l.catalog, l.key, property, active, count(o.catalog) AS objects,
       count(*) FILTER (WHERE list_contains(names, property)) AS carriers,
       count(o.catalog) > 0 AND count(*) FILTER (WHERE list_contains(names, property)) = 0 AS unknown
FROM listed l LEFT JOIN o ON o.catalog = l.catalog AND o.key = l.key GROUP BY l.catalog, l.key, property, active
"""
