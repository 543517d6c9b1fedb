"""Interface analysis: port, VLAN, optic and node reports of every snapshot.

Reports (sheet name -> report):

==============  ======================  ==============================================
topSystem       ``node_inventory``      switches and controllers
interface       ``interface_inventory`` configuration, state, optic and policy per port
intf_error      ``interface_errors``    discard/error counters with an error flag
sfp_sn          ``transceivers``        optic model, vendor and serial per port
all_encap       ``static_bindings``     EPG, VLAN and path of every static binding
epg_encap       ``epg_vlans``           distinct VLANs per EPG
intf_encap      ``path_vlans``          distinct VLANs per port or bundle path
leaf_encap      ``leaf_vlans``          VLANs deployed on switches
intf_prof_split ``port_profiles``       policy group per switch and port
==============  ======================  ==============================================

plus ``bundle_profiles`` (port-channel/vPC groups). All joins carry the
snapshot key ``(env, batch)``.

The three port classes (``l1PhysIf``, ``ethpmPhysIf``, ``ethpmFcot``) are
joined on the port dn; the state and optic objects are keyed by their own dn
minus a fixed suffix, so all three sides are hash-partitioned on the same
``(env, batch, port)`` key and the two joins share one exchange per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.functions.values import any_positive, whole_number
from fabriclens.operators.lists import distinct_sorted_list, in_order
from fabriclens.operators.ranges import expand_selectors, selector_rejects
from fabriclens.sources.objects import K, class_table, read_objects

REPORT_NAMES = {
    "topSystem": "node_inventory",
    "interface": "interface_inventory",
    "intf_error": "interface_errors",
    "sfp_sn": "transceivers",
    "all_encap": "static_bindings",
    "epg_encap": "epg_vlans",
    "intf_encap": "path_vlans",
    "leaf_encap": "leaf_vlans",
    "intf_prof_split": "port_profiles",
}

REPORT_ORDER = {
    "node_inventory": ["id"],
    "interface_inventory": ["dn"],
    "interface_errors": [],
    "transceivers": [],
    "static_bindings": [],
    "epg_vlans": ["dn"],
    "path_vlans": ["tDn"],
    "leaf_vlans": [],
    "port_profiles": ["_nodeid", "_intf_n"],
    "bundle_profiles": ["dn"],
}

NODE_FIELDS = ["name", "id", "fabricId", "podId", "role", "serial", "state", "version",
               "oobMgmtAddr", "inbMgmtAddr", "inbMgmtGateway", "lastRebootTime",
               "lastResetReason", "systemUpTime", "tepPool", "address"]
NODE_NUMBERS = ["id", "fabricId", "podId"]

PORT_FIELDS = ["id", "descr", "portT", "mode", "layer", "usage", "adminSt", "autoNeg", "modTs"]
PORT_STATE_FIELDS = ["lastLinkStChg", "accessVlan", "nativeVlan", "operSpeed", "operDuplex",
                     "operSt", "operStQual", "bundleIndex", "operVlans", "allowedVlans"]
OPTIC_FIELDS = ["guiCiscoEID", "guiName", "guiSN"]

INTERFACE_COLUMNS = ["dn", "_nodeid", "_intf", "_intf_p", "_intf_n", "descr", "portT", "layer",
                     "usage", "operSpeed", "operDuplex", "autoNeg", "adminSt", "operSt",
                     "operStQual", "guiCiscoEID", "bundleIndex", "accessVlan", "nativeVlan",
                     "operVlans", "allowedVlans", "_policyGrp", "lastLinkStChg", "modTs"]


def build_node_inventory(objects: DataFrame) -> DataFrame:
    """Switches and controllers; ``id``, ``fabricId``, ``podId`` as whole numbers."""
    t = class_table(objects, "topSystem", NODE_FIELDS)
    return t.select(*K, "dn", *[whole_number(c).alias(c) if c in NODE_NUMBERS else F.col(c)
                                for c in NODE_FIELDS])


def _counters(objects: DataFrame, class_name: str, suffix: str,
              discards: str, errors: str) -> DataFrame:
    t = class_table(objects, class_name, ["discards", "errors"])
    return t.select(*K, D.strip_suffix("dn", suffix).alias("dn"),
                    whole_number("discards").alias(discards),
                    whole_number("errors").alias(errors))


def build_interface_errors(objects: DataFrame) -> DataFrame:
    """Input counters of every port, output counters where present, and ``_haveError``."""
    counters_in = _counters(objects, "rmonIfIn", "/dbgIfIn", "_inDiscards", "_inErrors")
    counters_out = _counters(objects, "rmonIfOut", "/dbgIfOut", "_outDiscards", "_outErrors")
    joined = counters_in.join(counters_out, [*K, "dn"], "left")
    return joined.select(*K, "dn", "_inDiscards", "_inErrors", "_outDiscards", "_outErrors",
                         any_positive("_inDiscards", "_inErrors", "_outDiscards",
                                      "_outErrors").alias("_haveError"))


def build_transceivers(objects: DataFrame) -> DataFrame:
    """Optic model, vendor and serial, keyed by port dn."""
    t = class_table(objects, "ethpmFcot", OPTIC_FIELDS)
    return t.select(*K, D.strip_suffix("dn", "/phys/fcot").alias("dn"), *OPTIC_FIELDS)


def build_static_bindings(objects: DataFrame) -> DataFrame:
    """EPG (dn without the binding suffix), VLAN number as text, settings and path."""
    t = class_table(objects, "fvRsPathAtt", ["encap", "instrImedcy", "mode", "tDn"])
    return t.select(*K, D.path_binding_owner("dn").alias("dn"),
                    D.vlan_number("encap").alias("encap"), "instrImedcy", "mode", "tDn")


def build_epg_vlans(bindings: DataFrame) -> DataFrame:
    """Distinct VLANs per EPG as a text-sorted list."""
    rows = bindings.where(F.col("dn").isNotNull())
    return distinct_sorted_list(rows, [*K, "dn"], "encap")


def build_path_vlans(bindings: DataFrame) -> DataFrame:
    """Distinct VLANs per path as a text-sorted list."""
    rows = bindings.where(F.col("tDn").isNotNull())
    return distinct_sorted_list(rows, [*K, "tDn"], "encap")


def build_leaf_vlans(objects: DataFrame) -> DataFrame:
    """VLANs deployed on switches; ``encap`` keeps its ``vlan-`` prefix."""
    t = class_table(objects, "vlanCktEp", ["epgDn", "ctrl", "encap", "fabEncap", "id", "pcTag"])
    return t.select(*K, "dn", "epgDn", "ctrl", "encap", "fabEncap",
                    whole_number("id").alias("id"), "pcTag")


def selectors(objects: DataFrame) -> DataFrame:
    """Access port selectors: ``dn`` without ``/rsaccBaseGrp`` and the policy group name."""
    t = class_table(objects, "infraRsAccBaseGrp", ["tDn"])
    return t.select(*K, D.strip_suffix("dn", "/rsaccBaseGrp").alias("dn"),
                    D.policy_group_name("tDn").alias("_policyGrp"))


def build_port_profiles(objects: DataFrame) -> DataFrame:
    """Selectors expanded to one row per switch and port."""
    return (expand_selectors(selectors(objects))
            .select(*K, "dn", "_nodeid", "_intf_p", "_intf_n", "_policyGrp"))


def build_port_profile_rejects(objects: DataFrame) -> DataFrame:
    """Selectors outside the naming convention, with the reason."""
    return selector_rejects(selectors(objects)).select(*K, "dn", "_policyGrp", "reason")


def build_bundle_profiles(objects: DataFrame) -> DataFrame:
    """Port-channel and vPC policy groups."""
    return class_table(objects, "infraAccBndlGrp", ["name", "descr"])


def build_interface_inventory(objects: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """One row per configured port (more when overlapping selectors assign several groups)."""
    ports = class_table(objects, "l1PhysIf", PORT_FIELDS)
    state = class_table(objects, "ethpmPhysIf", PORT_STATE_FIELDS)
    state = state.where(F.col("dn").endswith("/phys")) \
        .withColumn("dn", D.strip_suffix("dn", "/phys"))
    optic = class_table(objects, "ethpmFcot", ["guiCiscoEID"])
    optic = optic.where(F.col("dn").endswith("/phys/fcot")) \
        .withColumn("dn", D.strip_suffix("dn", "/phys/fcot"))
    if profiles is None:
        profiles = build_port_profiles(objects)
    groups = profiles.select(*K, "_nodeid", "_intf_p", "_policyGrp")
    joined = (ports.join(state, [*K, "dn"], "left")
              .join(optic, [*K, "dn"], "left")
              .withColumn("_nodeid", D.node_id("dn"))
              .withColumn("_intf", F.col("id"))
              .withColumn("_intf_p", D.port_label("dn"))
              .withColumn("_intf_n", D.port_number("dn")))
    return joined.join(groups, [*K, "_nodeid", "_intf_p"], "left") \
        .select(*K, *INTERFACE_COLUMNS)


def interface_reports(objects: DataFrame) -> dict[str, DataFrame]:
    """The nine interface reports of every snapshot, by report name."""
    bindings = build_static_bindings(objects)
    profiles = build_port_profiles(objects)
    return {
        "node_inventory": build_node_inventory(objects),
        "interface_inventory": build_interface_inventory(objects, profiles),
        "interface_errors": build_interface_errors(objects),
        "transceivers": build_transceivers(objects),
        "static_bindings": bindings,
        "epg_vlans": build_epg_vlans(bindings),
        "path_vlans": build_path_vlans(bindings),
        "leaf_vlans": build_leaf_vlans(objects),
        "port_profiles": profiles,
    }


# -- queries over a data folder -------------------------------------------------

def node_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Switches and controllers of each snapshot."""
    return in_order(build_node_inventory(read_objects(spark, root)), [*K, "id"])


def interface_errors(spark: SparkSession, root: str) -> DataFrame:
    """Counters of every port with a flag for any non-zero counter."""
    return build_interface_errors(read_objects(spark, root))


def transceivers(spark: SparkSession, root: str) -> DataFrame:
    """Optic model, vendor and serial of every port reporting one."""
    return build_transceivers(read_objects(spark, root))


def interface_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The main interface report."""
    return in_order(build_interface_inventory(read_objects(spark, root)), REPORT_ORDER["interface_inventory"])


def static_bindings(spark: SparkSession, root: str) -> DataFrame:
    """Every static port binding."""
    return build_static_bindings(read_objects(spark, root))


def epg_vlans(spark: SparkSession, root: str) -> DataFrame:
    """Distinct VLANs statically bound to each EPG."""
    return in_order(build_epg_vlans(build_static_bindings(read_objects(spark, root))), REPORT_ORDER["epg_vlans"])


def path_vlans(spark: SparkSession, root: str) -> DataFrame:
    """Distinct VLANs bound to each port or bundle path."""
    return in_order(build_path_vlans(build_static_bindings(read_objects(spark, root))), REPORT_ORDER["path_vlans"])


def leaf_vlans(spark: SparkSession, root: str) -> DataFrame:
    """VLANs deployed on each switch."""
    return build_leaf_vlans(read_objects(spark, root))


def port_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Access port selectors expanded per switch and port."""
    return in_order(build_port_profiles(read_objects(spark, root)), REPORT_ORDER["port_profiles"])


def port_profile_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Access port selectors that could not be expanded."""
    return build_port_profile_rejects(read_objects(spark, root))


def bundle_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Port-channel and vPC policy groups."""
    return in_order(build_bundle_profiles(read_objects(spark, root)), REPORT_ORDER["bundle_profiles"])
