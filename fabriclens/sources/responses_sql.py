"""Reference SQL (DuckDB) for response checks and flattening, used by the tests."""

ENVELOPES_CTE = """
r AS (SELECT DISTINCT * FROM api_responses),
p AS (
  SELECT *,
    error IS NOT NULL OR coalesce(http_status <> 200, true) AS fetch_failed,
    coalesce(json_valid(body), false) AS json_ok,
    CASE device_type WHEN 'cisco_apic' THEN 'imdata' WHEN 'f5_ltm' THEN 'items'
                     WHEN 'cisco_mso' THEN class_key END AS lk
  FROM r
),
q AS (
  SELECT *,
    CASE WHEN json_ok THEN
      CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$."' || lk || '"') END
    END AS lst
  FROM p
),
e AS (
  SELECT *,
    CASE WHEN device_type = 'cisco_mso' AND tenants_id IS NOT NULL AND json_type(lst) = 'OBJECT'
         THEN json_extract(lst, '$."' || tenants_id || '"') END AS tenant_lst
  FROM q
),
env AS (
  SELECT *,
    CASE WHEN device_type = 'cisco_apic' THEN coalesce(json_type(lst) = 'ARRAY', false)
         WHEN device_type = 'cisco_mso' AND tenants_id IS NOT NULL THEN coalesce(json_type(lst) = 'OBJECT', false)
         WHEN device_type IN ('f5_ltm', 'cisco_mso') THEN coalesce(json_type(lst) = 'ARRAY', false)
         ELSE true END AS has_list,
    CASE WHEN device_type = 'cisco_mso' AND tenants_id IS NOT NULL
           THEN CASE WHEN json_type(tenant_lst) = 'ARRAY' THEN json_array_length(tenant_lst) END
         WHEN device_type IN ('cisco_apic', 'f5_ltm', 'cisco_mso') AND json_type(lst) = 'ARRAY'
           THEN json_array_length(lst) END AS n,
    device_type = 'cisco_apic' AND json_type(lst) = 'ARRAY'
      AND EXISTS (SELECT 1 FROM range(json_array_length(lst)::BIGINT) t(i)
                  WHERE json_extract(lst, '$[' || i || ']."' || class_key || '"') IS NULL) AS foreign_el,
    CASE WHEN device_type = 'cisco_apic' AND json_type(lst) = 'ARRAY' THEN
      TRY_CAST(json_extract_string(body, '$.totalCount') AS BIGINT) IS DISTINCT FROM json_array_length(lst)
    ELSE false END AS mismatch
  FROM e
),
checked AS (
  SELECT *,
    CASE WHEN fetch_failed THEN 'fetch_error'
         WHEN NOT json_ok THEN 'malformed'
         WHEN device_type IS NULL OR device_type NOT IN ('cisco_apic', 'f5_ltm', 'cisco_mso') THEN 'ok'
         WHEN NOT has_list THEN 'no_envelope'
         WHEN foreign_el THEN 'foreign_element'
         WHEN mismatch THEN 'count_mismatch'
         ELSE 'ok' END AS status,
    fetch_failed OR NOT json_ok
      OR (device_type IN ('cisco_apic', 'f5_ltm', 'cisco_mso') AND NOT has_list)
      OR coalesce(foreign_el, false) AS failed,
    device_type = 'cisco_mso' AND tenants_id IS NOT NULL
      AND coalesce(json_type(tenant_lst) <> 'ARRAY', true) AS tenant_missing
  FROM env
)"""

RESPONSE_ENVELOPE_CHECK_SQL = f"""
WITH {ENVELOPES_CTE}
SELECT response_id, environment, device_type, class_key, run_stamp, status,
       CASE WHEN has_list THEN n END::INTEGER AS elements
FROM checked
"""

FLATTEN_IMDATA_SQL = f"""
WITH {ENVELOPES_CTE},
el AS (
  SELECT response_id, environment, run_stamp, class_key, i::INTEGER AS position,
         json_extract(lst, '$[' || i || ']."' || class_key || '".attributes') AS a
  FROM checked, range(json_array_length(lst)::BIGINT) t(i)
  WHERE device_type = 'cisco_apic' AND status IN ('ok', 'count_mismatch')
)
SELECT response_id, environment, run_stamp, class_key, position,
       json_extract_string(a, '$.dn') AS dn,
       json_transform(a, '"MAP(VARCHAR, VARCHAR)"') AS attributes
FROM el
"""

_ITEMS = """
  SELECT response_id, environment, class_key, tenants_id, i::INTEGER AS position,
         json_extract(src, '$[' || i || ']') AS item
  FROM (SELECT *, CASE WHEN tenants_id IS NULL THEN lst ELSE tenant_lst END AS src FROM checked) c,
       range(json_array_length(src)::BIGINT) t(i)
  WHERE device_type = '{kind}' AND NOT fetch_failed AND json_type(src) = 'ARRAY'"""

FLATTEN_ITEMS_SQL = f"""
WITH {ENVELOPES_CTE},
it AS ({_ITEMS.format(kind='f5_ltm')})
SELECT response_id, environment, class_key, position,
       json_extract_string(item, '$.name') AS name,
       json_transform(item, '"MAP(VARCHAR, VARCHAR)"') AS fields
FROM it
"""

FLATTEN_KEYED_SQL = f"""
WITH {ENVELOPES_CTE},
it AS ({_ITEMS.format(kind='cisco_mso')} AND tenants_id IS NULL)
SELECT response_id, environment, class_key, position,
       json_extract_string(item, '$.id') AS id,
       json_transform(item, '"MAP(VARCHAR, VARCHAR)"') AS fields
FROM it
"""

FLATTEN_TENANT_SQL = f"""
WITH {ENVELOPES_CTE},
it AS ({_ITEMS.format(kind='cisco_mso')} AND tenants_id IS NOT NULL)
SELECT response_id, environment, class_key, tenants_id, position,
       json_extract_string(item, '$.id') AS id,
       json_transform(item, '"MAP(VARCHAR, VARCHAR)"') AS fields
FROM it
"""
