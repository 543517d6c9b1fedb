"""Whole analyses: run the report sets for every snapshot, write them, merge them.

* ``interface_analysis`` / ``contract_analysis`` write their reports for every
  accepted snapshot and return how many rows each one got (0 when empty).
* ``write_reports`` stores a report set, one table per report partitioned by
  ``env`` and ``batch`` with rows in the report's order, and replaces only the
  snapshots being written.
* ``merge_report_sets`` stacks same-named reports of several sets, tagging
  each row with its environment in a leading ``prefix`` column.
* ``collect_and_analyse`` runs collection and both analyses end to end.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fabriclens.functions.names import merged_name, source_name_parts
from fabriclens.plans import contracts, interfaces
from fabriclens.plans.collection import RUN, as_snapshot_objects, run_status, store_collection
from fabriclens.session import cut_lineage
from fabriclens.sources.inventory import read_catalog, read_devices
from fabriclens.sources.objects import K, accepted, read_objects, snapshot_keys
from fabriclens.sources.responses import read_responses
from fabriclens.sources.stored import output_folder, snapshot_sizes, write_snapshots

log = logging.getLogger(__name__)

INTERFACE_SHEETS = interfaces.REPORT_NAMES
CONTRACT_SHEETS = contracts.REPORT_NAMES


def write_reports(reports: Mapping[str, DataFrame], sheets: Mapping[str, str], snapshots: DataFrame,
                  out_dir: str, order: Mapping[str, list[str]]) -> DataFrame:
    """Store each report as table ``out_dir/<name>``; returns ``env, batch, report, rows`` as stored.

    ``snapshots`` lists the snapshots analysed. Each gets every report, with 0
    rows when it is empty, and loses what an earlier run stored for it.
    """
    written = []
    for sheet, name in sheets.items():
        write_snapshots(reports[name], snapshots, f"{out_dir}/{name}", order.get(name, []))
        written.append(snapshot_sizes(snapshots.sparkSession, f"{out_dir}/{name}")
                       .select(*K, F.lit(sheet).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, written).join(snapshots.select(*K).distinct(), K, "left_semi")


def run_interface_analysis(objects: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write the nine interface reports and, as ``port_profile_rejects``, the selectors left out."""
    write_snapshots(interfaces.build_port_profile_rejects(objects), snapshots, f"{out_dir}/port_profile_rejects")
    return write_reports(interfaces.interface_reports(objects), INTERFACE_SHEETS, snapshots, out_dir,
                         interfaces.REPORT_ORDER)


def run_contract_analysis(objects: DataFrame, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write the four contract reports."""
    return write_reports(contracts.contract_reports(objects), CONTRACT_SHEETS, snapshots, out_dir,
                         contracts.REPORT_ORDER)


#: The analyses of each device type. They take objects, snapshots and a folder, write their
#: reports there, and return ``env, batch, report, rows``.
ANALYSES: dict[str, list[Callable[[DataFrame, DataFrame, str], DataFrame]]] = {
    "cisco_apic": [run_interface_analysis, run_contract_analysis],
}


def register_analysis(device_type: str, analysis: Callable[[DataFrame, DataFrame, str], DataFrame]) -> None:
    """Have ``analysis`` run on what is collected from devices of ``device_type``."""
    ANALYSES.setdefault(device_type, []).append(analysis)


def _common_type(types: list[T.DataType]) -> T.DataType:
    distinct = {t.simpleString(): t for t in types}
    return next(iter(distinct.values())) if len(distinct) == 1 else T.StringType()


def merge_report_sets(sets: Mapping[str, Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Stack same-named reports of several environments.

    ``sets`` maps an environment to its report set. Each output report starts
    with ``prefix`` (the environment), then the columns of all inputs in
    first-seen order; a column missing from one input is null there, and a
    column whose type differs between inputs is cast to text everywhere.
    A report present in only some sets is kept.
    """
    names: list[str] = []
    for reports in sets.values():
        names += [n for n in reports if n not in names]
    merged = {}
    for name in names:
        parts = [(env, reports[name]) for env, reports in sets.items() if name in reports]
        columns: dict[str, list[T.DataType]] = {}
        for _, df in parts:
            for field in df.schema.fields:
                if field.name != "prefix":
                    columns.setdefault(field.name, []).append(field.dataType)
        target = {c: _common_type(ts) for c, ts in columns.items()}
        out = None
        for env, df in parts:
            cols = [F.lit(env).alias("prefix")]
            for c, t in target.items():
                cols.append((F.col(c).cast(t) if c in df.columns
                             else F.lit(None).cast(t)).alias(c))
            part = df.select(*cols)
            out = part if out is None else out.unionByName(part)
        merged[name] = out
    return merged


def write_merged_sets(sets: Mapping[str, Mapping[str, DataFrame]], stamp: str, folder: str) -> str:
    """Stack report sets, given by the names of their sources, and write them as one set; returns its folder.

    Each row is tagged with the environment that its source is named after. Sources of
    one environment are stacked one after the other.
    """
    merged = f"{folder}/{merged_name(list(sets), stamp)}"
    by_env: dict[str, dict[str, DataFrame]] = {}
    for source, reports in sets.items():
        own = by_env.setdefault(source_name_parts(source).env, {})
        for name, report in reports.items():
            own[name] = own[name].unionByName(report, allowMissingColumns=True) if name in own else report
    for name, report in merge_report_sets(by_env).items():
        report.write.parquet(f"{merged}/{name}")
    return merged


def latest_batches(objects: DataFrame, classes: list[str]) -> DataFrame:
    """``env, batch``: the greatest batch of each environment holding any of ``classes``."""
    return snapshot_keys(objects.where(F.col("class_name").isin(classes))).groupBy("env").agg(F.max("batch").alias("batch"))


def _limit_to(objects: DataFrame, snapshots: DataFrame) -> DataFrame:
    return accepted(objects).join(F.broadcast(snapshots), K, "left_semi")


# -- queries over a data folder -------------------------------------------------

def interface_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Write the nine interface reports of every accepted snapshot; returns their row counts."""
    objects = read_objects(spark, root)
    return run_interface_analysis(objects, cut_lineage(snapshot_keys(objects)), output_folder(spark, "interface-reports"))


def contract_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Write the four contract reports of every accepted snapshot; returns their row counts."""
    objects = read_objects(spark, root)
    return run_contract_analysis(objects, cut_lineage(snapshot_keys(objects)), output_folder(spark, "contract-reports"))


def merged_contract_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every environment's latest contract-subnet matrix, tagged with ``prefix``.

    The latest batch with contract objects is found first (a small
    aggregation), so the contract plan only runs on those snapshots.
    """
    objects = read_objects(spark, root)
    latest = latest_batches(objects, ["fvRsCons", "fvRsProv", "vzRsSubjFiltAtt"])
    scoped = _limit_to(objects, latest)
    matrix = contracts.build_contract_subnet_matrix(
        contracts.build_contract_pairs(scoped), contracts.build_epg_subnets(scoped))
    return matrix.select(F.col("env").alias("prefix"), *[c for c in matrix.columns if c != "env"])


def merge_environments(spark: SparkSession, root: str) -> DataFrame:
    """The latest interface and contract reports of all environments, stacked by name.

    Each environment contributes its newest snapshot. A row has its environment
    as ``prefix``, its ``report`` and ``batch``, and one struct column per report
    that holds the report's own typed columns; the structs of other reports are
    null. :func:`merge_report_sets` covers sets produced separately with
    drifting schemas.
    """
    objects = read_objects(spark, root)
    # Every report needs this short list, so it is made once.
    latest = cut_lineage(latest_batches(objects, [
        "topSystem", "l1PhysIf", "rmonIfIn", "ethpmFcot", "fvRsPathAtt", "vlanCktEp", "infraRsAccBaseGrp",
        "fvRsBd", "vzRsSubjFiltAtt", "fvRsCons", "fvRsProv"]))
    scoped = _limit_to(objects, latest)
    reports = {**interfaces.interface_reports(scoped), **contracts.contract_reports(scoped)}
    parts = [df.select(F.col("env").alias("prefix"), F.lit(name).alias("report"), "batch",
                       F.struct(*[c for c in df.columns if c not in K]).alias(name))
             for name, df in reports.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def diagnostic_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the ten intermediate tables behind the reports; returns where, and the rows per snapshot."""
    objects = read_objects(spark, root)
    snapshots, folder = cut_lineage(snapshot_keys(objects)), output_folder(spark, "diagnostic-tables")
    written = []
    for name, df in intermediate_tables(objects).items():
        write_snapshots(df, snapshots, f"{folder}/{name}")
        written.append(snapshot_sizes(spark, f"{folder}/{name}")
                       .select(F.lit(name).alias("table"), *K, "rows", F.lit(f"{folder}/{name}").alias("path")))
    return reduce(DataFrame.unionByName, written)


def intermediate_tables(objects: DataFrame) -> dict[str, DataFrame]:
    """The projected, suffix-stripped inputs of both analyses, for troubleshooting."""
    from fabriclens.sources.objects import class_table
    from fabriclens.functions import dn as D
    return {
        "l1PhysIf": class_table(objects, "l1PhysIf", interfaces.PORT_FIELDS),
        "ethpmPhysIf": class_table(objects, "ethpmPhysIf", interfaces.PORT_STATE_FIELDS)
        .withColumn("dn", D.strip_suffix("dn", "/phys")),
        "df_rmonIfIn": interfaces._counters(objects, "rmonIfIn", "/dbgIfIn",
                                            "_inDiscards", "_inErrors"),
        "df_rmonIfOut": interfaces._counters(objects, "rmonIfOut", "/dbgIfOut",
                                             "_outDiscards", "_outErrors"),
        "fvRsPathAtt": interfaces.build_static_bindings(objects),
        "intf_prof": interfaces.selectors(objects),
        "fvRsBd": contracts.bridge_domain_relations(objects).drop("rel_dn"),
        "fvSubnet": contracts.subnet_gateways(objects),
        "fvRsCons": contracts.consumers(objects),
        "fvRsProv": contracts.providers(objects),
    }


def collect_and_analyse(spark: SparkSession, root: str) -> DataFrame:
    """Collect every device-run, run the analyses of its device type, and list the runs.

    ``reports`` counts the reports stored for the run: nine interface and four
    contract reports for a collected controller, none for failed runs or for types
    without an analysis. An analysis that fails is logged and adds no reports; the
    others still run.
    """
    return analyse_collection(read_responses(spark, root), read_devices(spark, root), read_catalog(spark, root),
                              output_folder(spark, "collected"))


def analyse_collection(responses: DataFrame, devices: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Store the collection and its reports in ``folder``; one row per device-run."""
    status = run_status(responses)
    collected = store_collection(responses, devices, catalog, folder)
    counts = None
    for device_type, analyses in ANALYSES.items():
        runs = status.where(F.col("usable") & (F.col("device_type") == device_type)).select(
            F.col("environment").alias("env"), F.col("run_stamp").alias("batch"))
        objects = as_snapshot_objects(collected, device_type)
        for analysis in analyses:
            try:
                written = analysis(objects, runs, f"{folder}/reports/{device_type}").select(
                    F.col("env").alias("environment"), F.col("batch").alias("run_stamp"),
                    F.lit(device_type).alias("device_type"), "report")
            except PySparkException:
                log.exception("%s failed", analysis.__name__)
                continue
            counts = written if counts is None else counts.unionByName(written)
    collected_run = status.withColumnRenamed("usable", "collected")
    if counts is None:
        return collected_run.select(*RUN, "collected", F.lit(0).alias("reports"))
    run = ["environment", "run_stamp", "device_type"]
    reports = F.when(F.col("collected"), F.coalesce("reports", F.lit(0))).otherwise(0).cast("int").alias("reports")
    return (collected_run.join(counts.groupBy(*run).agg(F.count("report").alias("reports")), run, "left")
            .select(*RUN, "collected", reports))
