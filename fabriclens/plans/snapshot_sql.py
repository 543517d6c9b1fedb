"""Shared pieces of the reference SQL (DuckDB dialect) that tests run over the
same tables, registered as views under their own names.

The SQL states what a report returns in the plainest way; it is an
independent check of the Spark plans, never used by them.
"""

SNAPSHOT_RE = "^ciscoapic_([^_]+)_([0-9]{8}_[0-9]{4})$"

# Accepted snapshot rows with env and batch, repeats collapsed to the latest
# collected_at, then greatest attributes text.
OBJECTS_CTE = f"""
objects AS (
  SELECT regexp_extract(snapshot, '{SNAPSHOT_RE}', 1) AS env,
         regexp_extract(snapshot, '{SNAPSHOT_RE}', 2) AS batch,
         class_name, dn, attributes, collected_at
  FROM fabric_objects
  WHERE regexp_matches(snapshot, '{SNAPSHOT_RE}')
  QUALIFY row_number() OVER (PARTITION BY snapshot, class_name, dn
                             ORDER BY collected_at DESC, attributes DESC) = 1
)"""


def attr(name: str, source: str = "attributes") -> str:
    """Attribute text, with '' read as null."""
    return f"""nullif(json_extract_string({source}, '$."{name}"'), '')"""


def raw_attr(name: str, source: str = "attributes") -> str:
    """Attribute text as stored."""
    return f"""json_extract_string({source}, '$."{name}"')"""


def whole_number(expr: str) -> str:
    """All-digit text as BIGINT, else null."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


_OCT = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_ADDR = rf"{_OCT}\.{_OCT}\.{_OCT}\.{_OCT}"


def networks_cte(source: str, gateway: str = "gateway") -> str:
    """``nets(gateway, subnet, family)`` over the distinct non-null gateways of ``source``.

    IPv4: dotted quad without leading zeros, optional /length, /netmask or
    /hostmask. IPv6: hex groups with at most one '::', optional /length,
    written compressed in lower case.
    """
    return rf"""
gw AS (SELECT DISTINCT {gateway} AS g FROM {source} WHERE {gateway} IS NOT NULL),
v4 AS (
  SELECT g, split_part(g, '/', 1) AS a,
         CASE WHEN contains(g, '/') THEN split_part(g, '/', 2) END AS m
  FROM gw WHERE regexp_full_match(g, '{_ADDR}(/([0-9]+|{_ADDR}))?')
),
v4i AS (
  SELECT g,
    (split_part(a, '.', 1)::BIGINT << 24) + (split_part(a, '.', 2)::BIGINT << 16)
      + (split_part(a, '.', 3)::BIGINT << 8) + split_part(a, '.', 4)::BIGINT AS ai,
    m,
    CASE WHEN m IS NOT NULL AND contains(m, '.') THEN
      (split_part(m, '.', 1)::BIGINT << 24) + (split_part(m, '.', 2)::BIGINT << 16)
      + (split_part(m, '.', 3)::BIGINT << 8) + split_part(m, '.', 4)::BIGINT END AS mi
  FROM v4
),
v4p AS (
  SELECT g, ai,
    CASE WHEN m IS NULL THEN 32
         WHEN NOT contains(m, '.') THEN
           CASE WHEN length(ltrim(m, '0')) <= 2
                 AND coalesce(TRY_CAST(nullif(ltrim(m, '0'), '') AS BIGINT), 0) <= 32
                THEN coalesce(TRY_CAST(nullif(ltrim(m, '0'), '') AS BIGINT), 0) END
         WHEN (xor(mi, 4294967295) & (xor(mi, 4294967295) + 1)) = 0
           THEN 32 - bit_count(xor(mi, 4294967295))
         WHEN (mi & (mi + 1)) = 0 THEN 32 - bit_count(mi)
    END AS p
  FROM v4i
),
v4n AS (
  SELECT g, p, ai & CASE WHEN p = 0 THEN 0 ELSE ((4294967295 << (32 - p)) & 4294967295) END AS ni
  FROM v4p WHERE p IS NOT NULL
),
v4out AS (
  SELECT g, concat_ws('.', (ni >> 24) & 255, (ni >> 16) & 255, (ni >> 8) & 255, ni & 255)
            || '/' || p::VARCHAR AS subnet, 'ipv4' AS family
  FROM v4n
),
v6 AS (
  SELECT g, lower(split_part(g, '/', 1)) AS a,
         CASE WHEN contains(g, '/') THEN split_part(g, '/', 2) ELSE '128' END AS m
  FROM gw
  WHERE contains(g, ':') AND regexp_full_match(g, '[0-9A-Fa-f:]+(/[0-9]+)?')
    AND (length(g) - length(replace(g, '::', ''))) <= 2
),
v6g AS (
  SELECT g, m,
    CASE WHEN contains(a, '::') THEN
      (CASE WHEN split_part(a, '::', 1) = '' THEN []::VARCHAR[] ELSE string_split(split_part(a, '::', 1), ':') END)
      || list_transform(range(8 - (CASE WHEN split_part(a, '::', 1) = '' THEN 0 ELSE len(string_split(split_part(a, '::', 1), ':')) END)
                               - (CASE WHEN split_part(a, '::', 2) = '' THEN 0 ELSE len(string_split(split_part(a, '::', 2), ':')) END)), lambda x: '0')
      || (CASE WHEN split_part(a, '::', 2) = '' THEN []::VARCHAR[] ELSE string_split(split_part(a, '::', 2), ':') END)
    ELSE string_split(a, ':') END AS parts,
    contains(a, '::') AS compressed,
    CASE WHEN contains(a, '::') THEN
      (CASE WHEN split_part(a, '::', 1) = '' THEN 0 ELSE len(string_split(split_part(a, '::', 1), ':')) END)
      + (CASE WHEN split_part(a, '::', 2) = '' THEN 0 ELSE len(string_split(split_part(a, '::', 2), ':')) END)
    ELSE 8 END AS given
  FROM v6
),
v6p AS (
  SELECT g, parts,
    CASE WHEN length(ltrim(m, '0')) <= 3
          AND coalesce(TRY_CAST(nullif(ltrim(m, '0'), '') AS BIGINT), 0) <= 128
         THEN coalesce(TRY_CAST(nullif(ltrim(m, '0'), '') AS BIGINT), 0) END AS p
  FROM v6g
  WHERE len(parts) = 8 AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[0-9a-f]{{1,4}}')))
    AND ((compressed AND given <= 7) OR (NOT compressed AND given = 8))
),
v6m AS (
  SELECT g, p,
    ':' || array_to_string(list_transform(range(8), lambda i:
        printf('%x', ('0x' || parts[i + 1])::INTEGER
                     & CASE WHEN p - 16 * i >= 16 THEN 65535
                            WHEN p - 16 * i <= 0 THEN 0
                            ELSE (65535 << (16 - (p - 16 * i))) & 65535 END)), ':') || ':' AS s
  FROM v6p WHERE p IS NOT NULL
),
v6c AS (
  SELECT g, p,
    CASE WHEN contains(s, ':0:0:0:0:0:0:0:0:') THEN regexp_replace(s, ':0:0:0:0:0:0:0:0:', '::')
         WHEN contains(s, ':0:0:0:0:0:0:0:') THEN regexp_replace(s, ':0:0:0:0:0:0:0:', '::')
         WHEN contains(s, ':0:0:0:0:0:0:') THEN regexp_replace(s, ':0:0:0:0:0:0:', '::')
         WHEN contains(s, ':0:0:0:0:0:') THEN regexp_replace(s, ':0:0:0:0:0:', '::')
         WHEN contains(s, ':0:0:0:0:') THEN regexp_replace(s, ':0:0:0:0:', '::')
         WHEN contains(s, ':0:0:0:') THEN regexp_replace(s, ':0:0:0:', '::')
         WHEN contains(s, ':0:0:') THEN regexp_replace(s, ':0:0:', '::')
         ELSE s END AS c
  FROM v6m
),
v6out AS (
  SELECT g,
    regexp_replace(regexp_replace(c, '^:([^:])', '\1'), '([^:]):$', '\1') || '/' || p::VARCHAR AS subnet,
    'ipv6' AS family
  FROM v6c
),
nets AS (
  SELECT gw.g AS gateway, coalesce(v4out.subnet, v6out.subnet, '') AS subnet,
         coalesce(v4out.family, v6out.family) AS family
  FROM gw LEFT JOIN v4out ON v4out.g = gw.g LEFT JOIN v6out ON v6out.g = gw.g
)"""
