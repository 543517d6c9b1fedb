"""Reference SQL (DuckDB) for the address-space reports, used by the tests.

Containment is stated directly: network X contains Y when X's prefix is
not longer than Y's and Y's bits start with X's bits.
"""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, networks_cte, raw_attr


def _v6_groups(a: str) -> str:
    """The eight hex groups of a compressed IPv6 address text (no dotted tail)."""
    left = f"split_part({a}, '::', 1)"
    right = f"split_part({a}, '::', 2)"
    left_list = f"(CASE WHEN {left} = '' THEN []::VARCHAR[] ELSE string_split({left}, ':') END)"
    right_list = f"(CASE WHEN {right} = '' THEN []::VARCHAR[] ELSE string_split({right}, ':') END)"
    return (f"(CASE WHEN contains({a}, '::') THEN {left_list} || "
            f"list_transform(range(8 - len({left_list}) - len({right_list})), lambda x: '0') || "
            f"{right_list} ELSE string_split({a}, ':') END)")


def _all_bits(a: str, family: str) -> str:
    v4 = (f"array_to_string(list_transform(string_split({a}, '.'), "
          f"lambda o: lpad(bin(o::INTEGER), 8, '0')), '')")
    v6 = (f"array_to_string(list_transform({_v6_groups(a)}, "
          f"lambda x: lpad(bin(('0x' || x)::INTEGER), 16, '0')), '')")
    return f"(CASE WHEN {family} = 'ipv4' THEN {v4} ELSE {v6} END)"


_SUBNET_CTES = f"""
{OBJECTS_CTE},
sub_rows AS (
  SELECT env, batch, dn, regexp_replace(dn, '/subnet-.*$', '') AS owner,
         {attr('ip')} AS gateway
  FROM objects WHERE class_name = 'fvSubnet'
),
{networks_cte('sub_rows')},
sn AS (
  SELECT r.env, r.batch, r.dn, r.owner, r.gateway, coalesce(n.subnet, '') AS subnet,
         n.family, n.family IS NOT NULL AS valid
  FROM sub_rows r LEFT JOIN nets n ON n.gateway = r.gateway
),
nb0 AS (
  SELECT env, batch, dn, owner, subnet, family,
         split_part(subnet, '/', 1) AS a, split_part(subnet, '/', 2)::INTEGER AS plen
  FROM sn WHERE valid
),
nb AS (
  SELECT env, batch, dn, owner, subnet, family, plen,
         left({_all_bits('a', 'family')}, plen) AS bits
  FROM nb0
)"""

SUBNET_NETWORKS_SQL = f"""
WITH {_SUBNET_CTES}
SELECT env, batch, dn, owner, gateway, subnet, family, valid FROM sn
"""

OVERLAPPING_SUBNETS_SQL = f"""
WITH {_SUBNET_CTES}
SELECT x.env, x.batch, x.dn AS dn_a, x.subnet AS subnet_a, y.dn AS dn_b, y.subnet AS subnet_b,
       x.subnet = y.subnet AS same_network
FROM nb x JOIN nb y
  ON x.env = y.env AND x.batch = y.batch AND x.family = y.family AND x.dn < y.dn
WHERE (x.plen <= y.plen AND left(y.bits, x.plen) = x.bits)
   OR (y.plen <= x.plen AND left(x.bits, y.plen) = y.bits)
"""

ENDPOINT_SUBNET_MATCH_SQL = f"""
WITH {_SUBNET_CTES},
ep_rows AS (
  SELECT env, batch, dn, {raw_attr('ip')} AS ip,
         regexp_replace(dn, '/cep-[^/]+$', '') AS epg
  FROM objects WHERE class_name = 'fvCEp'
),
ep_in AS (SELECT * FROM ep_rows WHERE NOT contains(ip, '/')),
ep_nets AS (SELECT * FROM (WITH {networks_cte('ep_in', 'ip')}
  SELECT gateway, subnet, family FROM nets)),
eps AS (
  SELECT e.env, e.batch, e.dn, e.ip, e.epg, n.family,
         {_all_bits("split_part(n.subnet, '/', 1)", 'n.family')} AS bits
  FROM ep_in e JOIN ep_nets n ON n.gateway = e.ip
  WHERE n.family IS NOT NULL AND e.ip <> '0.0.0.0'
),
best AS (
  SELECT e.env, e.batch, e.dn, nb.subnet, nb.owner
  FROM eps e JOIN nb
    ON nb.env = e.env AND nb.batch = e.batch AND nb.family = e.family
   AND left(e.bits, nb.plen) = nb.bits
  QUALIFY row_number() OVER (PARTITION BY e.env, e.batch, e.dn
                             ORDER BY nb.plen DESC, nb.owner, nb.dn) = 1
),
bd AS (
  SELECT env, batch, regexp_replace(dn, '/rsbd$', '') AS epg, {attr('tDn')} AS bd
  FROM objects WHERE class_name = 'fvRsBd'
)
SELECT e.env, e.batch, e.dn, e.ip, e.epg, b.subnet, b.owner,
       coalesce(b.owner = e.epg OR b.owner = bd.bd, false) AS own
FROM eps e
LEFT JOIN best b ON b.env = e.env AND b.batch = e.batch AND b.dn = e.dn
LEFT JOIN bd ON bd.env = e.env AND bd.batch = e.batch AND bd.epg = e.epg
"""

ADDRESS_SPACE_USAGE_SQL = f"""
WITH m AS ({ENDPOINT_SUBNET_MATCH_SQL}),
sn AS (SELECT * FROM ({SUBNET_NETWORKS_SQL}) WHERE valid),
{networks_cte('m', 'ip')},
used AS (
  SELECT env, batch, m.subnet, count(DISTINCT nets.subnet) AS used
  FROM m JOIN nets ON nets.gateway = m.ip WHERE m.subnet IS NOT NULL GROUP BY ALL
),
{OBJECTS_CTE},
steps AS (
  SELECT env, batch, lag(batch) OVER (PARTITION BY env ORDER BY batch) AS prev_batch
  FROM (SELECT DISTINCT env, batch FROM objects)
),
now AS (
  SELECT env, batch, prev_batch, sn.subnet, any_value(family) AS family, count(DISTINCT owner) AS owners,
         coalesce(any_value(used), 0) AS used
  FROM sn JOIN steps USING (env, batch) LEFT JOIN used USING (env, batch, subnet) GROUP BY env, batch, prev_batch, sn.subnet
)
SELECT a.env, a.batch, a.subnet, a.owners, a.used,
       a.used / pow(2.0::DOUBLE, CASE WHEN a.family = 'ipv4' THEN 32 ELSE 128 END - split_part(a.subnet, '/', 2)::INTEGER) AS share,
       b.used AS prev_used
FROM now a LEFT JOIN now b ON b.env = a.env AND b.batch = a.prev_batch AND b.subnet = a.subnet
"""
