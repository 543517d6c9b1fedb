"""Reference SQL (DuckDB) for the final results of the streaming jobs, used by the tests.

A stream's final table must equal the batch answer over the whole input,
whatever the arrival order, redelivery or restarts.
"""

from fabriclens.plans.history_sql import COUNTER_DELTAS_SQL
from fabriclens.sources.responses_sql import ENVELOPES_CTE

STREAM_COUNTER_ALERTS_SQL = f"""
SELECT env, dn, batch, prev_batch, errors_delta FROM ({COUNTER_DELTAS_SQL})
WHERE errors_delta >= 1000
"""

STREAM_COLLECTION_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT environment, device_ip, run_stamp, count(*) AS responses,
       count(*) FILTER (WHERE error IS NOT NULL OR coalesce(http_status <> 200, true)) AS failed,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM r GROUP BY ALL
"""

STREAM_INGEST_RESPONSES_SQL = f"""
WITH {ENVELOPES_CTE},
apic AS (
  SELECT response_id, environment, device_type, class_key, run_stamp, i::INTEGER AS position,
         json_extract(lst, '$[' || i || ']."' || class_key || '"') AS el,
         json_extract(lst, '$[' || i || ']."' || class_key || '".attributes') AS a
  FROM checked, range(json_array_length(lst)::BIGINT) t(i)
  WHERE device_type = 'cisco_apic' AND NOT fetch_failed AND json_ok AND json_type(lst) = 'ARRAY'
),
src AS (
  SELECT *, CASE WHEN device_type = 'cisco_mso' AND tenants_id IS NOT NULL
                 THEN tenant_lst ELSE lst END AS src
  FROM checked
),
items AS (
  SELECT response_id, environment, device_type, class_key, run_stamp, i::INTEGER AS position,
         json_extract(src, '$[' || i || ']') AS a
  FROM src, range(json_array_length(src)::BIGINT) t(i)
  WHERE device_type IN ('f5_ltm', 'cisco_mso') AND NOT fetch_failed AND json_ok
    AND json_type(src) = 'ARRAY'
)
SELECT response_id, environment, device_type, class_key, run_stamp, position,
       json_extract_string(a, '$.dn') AS dn, json_transform(a, '"MAP(VARCHAR, VARCHAR)"') AS attributes
FROM apic WHERE el IS NOT NULL
UNION ALL
SELECT response_id, environment, device_type, class_key, run_stamp, position,
       json_extract_string(a, '$.dn') AS dn, json_transform(a, '"MAP(VARCHAR, VARCHAR)"') AS attributes
FROM items
"""
