"""Learned and unsupervised port scores built from counters and state.

* ``port_fault_model``: per environment, a logistic regression (Spark ML,
  trained in parallel over partitions) predicts whether a port carries a
  raised fault in the next snapshot, from that snapshot's counters, error
  growth, operational state and optic presence. It trains on every snapshot
  but the two newest and scores the ports of the newest but one, whose
  outcome the newest snapshot shows.
* ``counter_anomaly_scores``: robust z-scores of each port's error growth
  against its own history and against its fabric in the same snapshot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.functions import dn as D
from fabriclens.plans.history import build_counter_deltas
from fabriclens.plans.interfaces import build_interface_errors, build_transceivers
from fabriclens.sources.objects import K, class_table, read_objects
from fabriclens.sources.stored import output_folder

COUNTERS = ["_inErrors", "_inDiscards", "_outErrors", "_outDiscards"]
DELTAS = ["errors_delta", "discards_delta"]
# Scale of the median absolute deviation that matches a normal spread.
MAD_SCALE = 1.4826


def port_features(objects: DataFrame) -> DataFrame:
    """``env, batch, dn`` of every configured port plus numeric features of that snapshot."""
    ports = class_table(objects, "l1PhysIf", ["adminSt"]).select(*K, "dn", "adminSt")
    counters = build_interface_errors(objects).select(*K, "dn", *COUNTERS)
    deltas = build_counter_deltas(objects).select("env", "batch", "dn", *DELTAS, "reset")
    state = (class_table(objects, "ethpmPhysIf", ["operSt"])
             .select(*K, D.strip_suffix("dn", "/phys").alias("dn"), "operSt"))
    optics = build_transceivers(objects).select(*K, "dn").distinct().withColumn("_optic", F.lit(1.0))
    joined = (ports.join(counters, [*K, "dn"], "left")
              .join(deltas, [*K, "dn"], "left")
              .join(state, [*K, "dn"], "left")
              .join(optics, [*K, "dn"], "left"))
    features = []
    for c in COUNTERS + DELTAS:
        features.append(F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"f{c}"))
        features.append(F.col(c).isNull().cast("double").alias(f"f{c}_missing"))
    features += [
        F.coalesce(F.col("reset").cast("double"), F.lit(0.0)).alias("f_reset"),
        (F.col("operSt") == "up").cast("double").alias("f_up"),
        F.coalesce((F.col("operSt") == "down").cast("double"), F.lit(0.0)).alias("f_down"),
        F.coalesce((F.col("adminSt") == "up").cast("double"), F.lit(0.0)).alias("f_admin_up"),
        F.coalesce(F.col("_optic"), F.lit(0.0)).alias("f_optic"),
    ]
    return joined.select(*K, "dn", *features).fillna(0.0, subset=["f_up"])


def next_fault_labels(objects: DataFrame, features: DataFrame) -> DataFrame:
    """``env, batch, dn, label, rank``: label 1 when the env's next batch raises a fault on the port.

    ``rank`` is 1 for the environment's newest batch, 2 for the one before, and so on.
    """
    batches = features.select(*K).distinct()
    order = Window.partitionBy("env").orderBy("batch")
    steps = (batches.withColumn("next_batch", F.lead("batch").over(order))
             .withColumn("rank", F.row_number().over(Window.partitionBy("env")
                                                      .orderBy(F.col("batch").desc()))))
    faults = class_table(objects, "faultInst", ["severity"])
    raised = (faults.where(F.col("severity").isNull() | (F.col("severity") != "cleared"))
              .select("env", F.col("batch").alias("next_batch"),
                      D.fault_target("dn").alias("dn"))
              .distinct().withColumn("label", F.lit(1.0)))
    return (features.join(steps, [*K], "inner")
            .join(raised, ["env", "next_batch", "dn"], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))


def build_port_fault_model(objects: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Scores in [0, 1] for the ports of each environment's newest batch but one."""
    # Training reads its rows several times, so the joins behind them are done once and stored.
    spark, folder = objects.sparkSession, output_folder(objects.sparkSession, "port-features")
    features = port_features(objects)
    features.write.parquet(f"{folder}/features")
    labels = next_fault_labels(objects, spark.read.schema(features.schema).parquet(f"{folder}/features"))
    labels.write.parquet(f"{folder}/labelled")
    labelled = spark.read.schema(labels.schema).parquet(f"{folder}/labelled")
    names = [c for c in labelled.columns if c.startswith("f")]
    train = labelled.where(F.col("rank") > 2)
    target = labelled.where(F.col("rank") == 2)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(target)
    return scored.select(*K, "dn", vector_to_array("probability")[1].alias("score"))


def robust_scores(deltas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Error growth against the port's own history and its fabric, as robust z-scores.

    For each reference group the centre is the median and the spread the
    median absolute deviation; ``1`` is added to the scaled spread so that
    flat histories do not divide by zero. ``score`` is the larger of the two.
    """
    x = deltas.where(F.col("errors_delta").isNotNull())

    def spread(keys: list[str], prefix: str) -> DataFrame:
        centre = x.groupBy(*keys).agg(
            F.percentile_approx("errors_delta", 0.5, accuracy).alias(f"{prefix}_median"))
        dev = (x.join(centre, keys)
               .withColumn("_dev", F.abs(F.col("errors_delta") - F.col(f"{prefix}_median")))
               .groupBy(*keys, f"{prefix}_median")
               .agg(F.percentile_approx("_dev", 0.5, accuracy).alias(f"{prefix}_mad")))
        return dev

    own = spread(["env", "dn"], "own")
    fabric = spread(["env", "batch"], "fabric")
    scored = x.join(own, ["env", "dn"]).join(fabric, ["env", "batch"])

    def z(prefix: str):
        return (F.abs(F.col("errors_delta") - F.col(f"{prefix}_median"))
                / (F.lit(MAD_SCALE) * F.col(f"{prefix}_mad") + F.lit(1.0)))

    return scored.select(
        "env", "batch", "dn", "errors_delta", "discards_delta",
        z("own").alias("own_score"), z("fabric").alias("fabric_score"),
        F.greatest(z("own"), z("fabric")).alias("score"))


# -- queries over a data folder -------------------------------------------------

def port_fault_model(spark: SparkSession, root: str) -> DataFrame:
    """Fault likelihood of each port of every environment's newest batch but one."""
    return build_port_fault_model(read_objects(spark, root))


def counter_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Ports whose error growth is unusual for themselves or their fabric."""
    return robust_scores(build_counter_deltas(read_objects(spark, root)))
