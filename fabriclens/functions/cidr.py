"""Gateway address -> network prefix.

A gateway such as ``10.1.1.130/25`` names the network ``10.1.1.128/25``. The
rules follow Python's ``ipaddress.ip_network(value, strict=False)``:

* IPv4 octets are 0-255 with no leading zeros; a bare address gets ``/32``;
* the part after ``/`` is a prefix length (leading zeros allowed), a netmask
  (``255.255.255.0``) or a hostmask (``0.0.0.255``);
* IPv6 networks are written compressed and lower case; a bare address gets
  ``/128``;
* null or anything else (spaces, junk, bad octets, a length out of range)
  gives ``''``.

IPv4 is computed natively with integer arithmetic inside whole-stage
codegen. Only values containing ``:`` (IPv6 candidates) are handed, in Arrow
batches, to a pandas UDF backed by the standard library; all other rows reach
the UDF as nulls, so the Python side does no work for them.
"""

from __future__ import annotations

import ipaddress
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python functions by value so executors need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
IPV4_PATTERN = rf"^{_ADDRESS}(?:/(?:[0-9]+|{_ADDRESS}))?\z"

_ALL_ONES = 0xFFFFFFFF


def _ipv4_int(text: Column) -> Column:
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("bigint")
    for i in range(4):
        value = F.shiftleft(value, 8) + F.get(parts, i).cast("bigint")
    return value


def _prefix_from_mask(mask: Column) -> Column:
    """Prefix length of a netmask, else of a hostmask, else null."""
    inverted = F.lit(_ALL_ONES).cast("bigint").bitwiseXOR(mask)
    is_netmask = inverted.bitwiseAND(inverted + 1) == 0
    is_hostmask = mask.bitwiseAND(mask + 1) == 0
    return (F.when(is_netmask, F.lit(32) - F.bit_count(inverted))
            .when(is_hostmask, F.lit(32) - F.bit_count(mask)))


def _ipv4_prefix(c: Column) -> Column:
    """Prefix length of an IPv4-shaped gateway, null when the mask is invalid."""
    has_mask = F.instr(c, "/") > 0
    mask_text = F.substring_index(c, "/", -1)
    length = mask_text.try_cast("bigint")
    return (F.when(~has_mask, F.lit(32))
            .when(~mask_text.contains("."), F.when(length <= 32, length))
            .otherwise(_prefix_from_mask(_ipv4_int(mask_text))))


def _ipv4_network_text(c: Column, prefix: Column) -> Column:
    mask = F.when(prefix == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftleft", F.lit(_ALL_ONES).cast("bigint"),
                        (F.lit(32) - prefix).cast("int"))
        .bitwiseAND(F.lit(_ALL_ONES)))
    network = _ipv4_int(F.substring_index(c, "/", 1)).bitwiseAND(mask)
    return F.concat(
        F.concat_ws(".", *[F.shiftright(network, s).bitwiseAND(255).cast("string")
                           for s in (24, 16, 8, 0)]),
        F.lit("/"), prefix.cast("string"))


def python_network(value: str | None) -> str | None:
    """Reference rule for one value, used for non-IPv4 candidates and in tests."""
    if value is None:
        return None
    try:
        return str(ipaddress.ip_network(value, strict=False))
    except ValueError:
        return ""


@F.pandas_udf(T.StringType())
def _python_network_udf(values: pd.Series) -> pd.Series:
    return values.map(python_network, na_action="ignore")


def with_network(df: DataFrame, gateway: str, subnet: str = "subnet",
                 family: str | None = None) -> DataFrame:
    """Add the network of column ``gateway`` (``''`` when null or invalid).

    With ``family`` set, also add ``'ipv4'``/``'ipv6'`` (null when invalid).
    The steps are staged as separate columns so that each expression is
    generated once and stays small enough for whole-stage codegen.
    """
    g = F.col(gateway)
    staged = (df
              .withColumn("_net_v6", _python_network_udf(F.when(g.contains(":"), g)))
              .withColumn("_net_v4_shape", F.coalesce(g.rlike(IPV4_PATTERN), F.lit(False)))
              .withColumn("_net_prefix", F.when(F.col("_net_v4_shape"), _ipv4_prefix(g))))
    v4_ok = F.col("_net_prefix").isNotNull()
    v6 = F.coalesce(F.col("_net_v6"), F.lit(""))
    staged = staged.withColumn(
        "_net_v4", F.when(v4_ok, _ipv4_network_text(g, F.col("_net_prefix"))))
    out = staged.withColumn(
        subnet, F.when(g.isNull(), F.lit(""))
        .when(g.contains(":"), v6)
        .otherwise(F.coalesce(F.col("_net_v4"), F.lit(""))))
    if family:
        out = out.withColumn(
            family, F.when(g.contains(":") & (v6 != ""), F.lit("ipv6"))
            .when(~g.contains(":") & v4_ok, F.lit("ipv4")))
    return out.drop("_net_v6", "_net_v4_shape", "_net_prefix", "_net_v4")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, their columns computed once.

    Filters that Spark derives from later joins don't pass a generator. Without
    it they would carry a copy of every formula below the join.
    """
    return df.select(F.explode(F.array(F.struct("*"))).alias("_row")).select("_row.*")


def network_bits(subnet: Column) -> Column:
    """Network bits of a canonical ``address/length`` as a '0'/'1' string of ``length`` chars.

    Works on the text :func:`with_network` produces. Comparing bit prefixes
    turns "network A contains network B" into string equality, so
    containment and longest-prefix matches become equi-joins.
    """
    address = F.substring_index(subnet, "/", 1)
    length = F.substring_index(subnet, "/", -1).try_cast("int")
    return F.substring(address_bits(address), 1, length)


def python_address_bits(value: str | None) -> str | None:
    """All 128 bits of an IPv6 address as text, null when it does not parse."""
    if value is None:
        return None
    try:
        return format(int(ipaddress.IPv6Address(value)), "0128b")
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _ipv6_bits_udf(values: pd.Series) -> pd.Series:
    return values.map(python_address_bits, na_action="ignore")


def address_bits(address: Column) -> Column:
    """All bits of a canonical IPv4 (32) or IPv6 (128) address as a '0'/'1' string.

    IPv4 stays native (integer value, then ``bin``); only IPv6 values reach
    the Arrow-batched UDF, other rows arrive there as nulls.
    """
    is_v6 = address.contains(":")
    octets = F.split(address, r"\.")
    value = F.lit(0).cast("bigint")
    for i in range(4):
        value = F.shiftleft(value, 8) + F.get(octets, i).try_cast("bigint")
    v4 = F.lpad(F.bin(value), 32, "0")
    return F.when(is_v6, _ipv6_bits_udf(F.when(is_v6, address))).otherwise(v4)
