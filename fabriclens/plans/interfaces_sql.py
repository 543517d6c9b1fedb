"""Reference SQL (DuckDB) for the interface reports, used by the tests."""

from fabriclens.plans.snapshot_sql import OBJECTS_CTE, attr, whole_number

_NODE_FIELDS = ["name", "id", "fabricId", "podId", "role", "serial", "state", "version",
                "oobMgmtAddr", "inbMgmtAddr", "inbMgmtGateway", "lastRebootTime",
                "lastResetReason", "systemUpTime", "tepPool", "address"]


def _node_column(name: str) -> str:
    if name in ("id", "fabricId", "podId"):
        return f'{whole_number(attr(name))} AS "{name}"'
    return f'{attr(name)} AS "{name}"'


NODE_INVENTORY_SQL = f"""
WITH {OBJECTS_CTE}
SELECT env, batch, dn, {", ".join(_node_column(n) for n in _NODE_FIELDS)}
FROM objects WHERE class_name = 'topSystem'
"""

_ERRORS_CTE = f"""
cin AS (
  SELECT env, batch, regexp_replace(dn, '/dbgIfIn$', '') AS dn,
         {whole_number(attr('discards'))} AS in_d, {whole_number(attr('errors'))} AS in_e
  FROM objects WHERE class_name = 'rmonIfIn'
),
cout AS (
  SELECT env, batch, regexp_replace(dn, '/dbgIfOut$', '') AS dn,
         {whole_number(attr('discards'))} AS out_d, {whole_number(attr('errors'))} AS out_e
  FROM objects WHERE class_name = 'rmonIfOut'
),
errs AS (
  SELECT cin.env, cin.batch, cin.dn, in_d AS _inDiscards, in_e AS _inErrors,
         out_d AS _outDiscards, out_e AS _outErrors,
         coalesce(in_d > 0, false) OR coalesce(in_e > 0, false)
           OR coalesce(out_d > 0, false) OR coalesce(out_e > 0, false) AS _haveError
  FROM cin LEFT JOIN cout ON cout.env = cin.env AND cout.batch = cin.batch AND cout.dn = cin.dn
)"""

INTERFACE_ERRORS_SQL = f"""
WITH {OBJECTS_CTE},
{_ERRORS_CTE}
SELECT * FROM errs
"""

TRANSCEIVERS_SQL = f"""
WITH {OBJECTS_CTE}
SELECT env, batch, regexp_replace(dn, '/phys/fcot$', '') AS dn,
       {attr('guiCiscoEID')} AS guiCiscoEID, {attr('guiName')} AS guiName, {attr('guiSN')} AS guiSN
FROM objects WHERE class_name = 'ethpmFcot'
"""

_BINDINGS_CTE = f"""
bindings AS (
  SELECT env, batch, regexp_replace(dn, '/rspathAtt-\\[topology/.*\\]\\]$', '') AS dn,
         regexp_replace({attr('encap')}, '^vlan-', '') AS encap,
         {attr('instrImedcy')} AS instrImedcy, {attr('mode')} AS mode, {attr('tDn')} AS tDn
  FROM objects WHERE class_name = 'fvRsPathAtt'
)"""

STATIC_BINDINGS_SQL = f"""
WITH {OBJECTS_CTE},
{_BINDINGS_CTE}
SELECT * FROM bindings
"""

EPG_VLANS_SQL = f"""
WITH {OBJECTS_CTE},
{_BINDINGS_CTE}
SELECT env, batch, dn, string_agg(DISTINCT encap, ',' ORDER BY encap) AS encap
FROM bindings WHERE dn IS NOT NULL GROUP BY env, batch, dn
"""

PATH_VLANS_SQL = f"""
WITH {OBJECTS_CTE},
{_BINDINGS_CTE}
SELECT env, batch, tDn, string_agg(DISTINCT encap, ',' ORDER BY encap) AS encap
FROM bindings WHERE tDn IS NOT NULL GROUP BY env, batch, tDn
"""

LEAF_VLANS_SQL = f"""
WITH {OBJECTS_CTE}
SELECT env, batch, dn, {attr('epgDn')} AS epgDn, {attr('ctrl')} AS ctrl, {attr('encap')} AS encap,
       {attr('fabEncap')} AS fabEncap, {whole_number(attr('id'))} AS id, {attr('pcTag')} AS pcTag
FROM objects WHERE class_name = 'vlanCktEp'
"""

BUNDLE_PROFILES_SQL = f"""
WITH {OBJECTS_CTE}
SELECT env, batch, dn, {attr('name')} AS name, {attr('descr')} AS descr
FROM objects WHERE class_name = 'infraAccBndlGrp'
"""

_SELECTOR_RE = r"accportprof-lif-([0-9]+(-[0-9]+)?)/hports-([pP][0-9]+(-\w+)?)-typ-range"

_PROFILES_CTE = f"""
sel AS (
  SELECT env, batch, regexp_replace(dn, '/rsaccBaseGrp$', '') AS dn,
         regexp_replace({attr('tDn')}, 'uni/infra/funcprof/(accportgrp-|accbundle-)(.*)$', '\\2') AS pg
  FROM objects WHERE class_name = 'infraRsAccBaseGrp'
),
parsed AS (
  SELECT *, regexp_extract(dn, '{_SELECTOR_RE}', 1) AS nodes,
            regexp_extract(dn, '{_SELECTOR_RE}', 3) AS ports
  FROM sel
),
okay AS (
  SELECT * FROM parsed
  WHERE nodes <> '' AND ports <> ''
    AND (NOT contains(ports, '-') OR len(regexp_extract_all(ports, '[0-9]+')) >= 2)
),
by_node AS (
  SELECT okay.*, unnest(CASE WHEN contains(nodes, '-')
      THEN list_transform(range(split_part(nodes, '-', 1)::BIGINT, split_part(nodes, '-', 2)::BIGINT + 1),
                          lambda x: x::VARCHAR)
      ELSE [nodes] END) AS nodeid
  FROM okay
),
profiles AS (
  SELECT env, batch, dn, nodeid AS _nodeid, pt.p AS _intf_p, pt.n AS _intf_n, pg AS _policyGrp
  FROM (
    SELECT by_node.*, unnest(CASE WHEN contains(ports, '-')
        THEN list_transform(range(regexp_extract_all(ports, '[0-9]+')[1]::BIGINT,
                                  regexp_extract_all(ports, '[0-9]+')[2]::BIGINT + 1),
                            lambda x: {{'p': left(ports, 1) || x::VARCHAR, 'n': x::VARCHAR}})
        ELSE [{{'p': ports, 'n': substr(ports, 2)}}] END) AS pt
    FROM by_node
  )
)"""

PORT_PROFILES_SQL = f"""
WITH {OBJECTS_CTE},
{_PROFILES_CTE}
SELECT * FROM profiles
"""

_PORT_FIELDS = ["id", "descr", "portT", "mode", "layer", "usage", "adminSt", "autoNeg", "modTs"]
_STATE_FIELDS = ["lastLinkStChg", "accessVlan", "nativeVlan", "operSpeed", "operDuplex",
                 "operSt", "operStQual", "bundleIndex", "operVlans", "allowedVlans"]

INTERFACE_INVENTORY_SQL = f"""
WITH {OBJECTS_CTE},
{_PROFILES_CTE},
ports AS (
  SELECT env, batch, dn, {", ".join(f'{attr(f)} AS "{f}"' for f in _PORT_FIELDS)}
  FROM objects WHERE class_name = 'l1PhysIf'
),
state AS (
  SELECT env, batch, dn, {", ".join(f'{attr(f)} AS "{f}"' for f in _STATE_FIELDS)}
  FROM objects WHERE class_name = 'ethpmPhysIf'
),
optic AS (
  SELECT env, batch, dn, {attr('guiCiscoEID')} AS guiCiscoEID
  FROM objects WHERE class_name = 'ethpmFcot'
),
joined AS (
  SELECT p.*, {", ".join(f's."{f}"' for f in _STATE_FIELDS)}, o.guiCiscoEID,
         regexp_replace(p.dn, '.*node-([0-9]+).*', '\\1') AS _nodeid,
         regexp_replace(p.dn, '.*\\[eth1/([0-9]+)\\].*', 'p\\1') AS _intf_p,
         regexp_replace(p.dn, '.*\\[eth1/([0-9]+)\\].*', '\\1') AS _intf_n
  FROM ports p
  LEFT JOIN state s ON s.env = p.env AND s.batch = p.batch AND s.dn = p.dn || '/phys'
  LEFT JOIN optic o ON o.env = p.env AND o.batch = p.batch AND o.dn = p.dn || '/phys/fcot'
)
SELECT j.env, j.batch, j.dn, j._nodeid, j.id AS _intf, j._intf_p, j._intf_n, descr, portT, layer,
       usage, operSpeed, operDuplex, autoNeg, adminSt, operSt, operStQual, guiCiscoEID,
       bundleIndex, accessVlan, nativeVlan, operVlans, allowedVlans, pr._policyGrp,
       lastLinkStChg, modTs
FROM joined j LEFT JOIN profiles pr
  ON pr.env = j.env AND pr.batch = j.batch AND pr._nodeid = j._nodeid AND pr._intf_p = j._intf_p
"""
