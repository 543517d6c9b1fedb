"""The fault model ranks next-snapshot faults well; anomaly scores match a direct computation."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from support import data_dir
from fabriclens.plans import models
from fabriclens.sources.objects import read_objects


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_fault_model_auc_on_held_out_batch(spark, folder):
    root = data_dir(folder)
    objects = read_objects(spark, root)
    scores = models.build_port_fault_model(objects)
    labels = (models.next_fault_labels(objects, models.port_features(objects))
              .where(F.col("rank") == 2).select("env", "batch", "dn", "label"))
    joined = scores.join(labels, ["env", "batch", "dn"])
    assert joined.count() == scores.count() == labels.count()
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.7, auc


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def test_anomaly_scores_match_direct_computation(spark):
    # Made-up growth values for the test, including a flat port and an outlier.
    rows = [("lab", b, p, d, 0) for p, series in {
        "p1": [0, 0, 0, 0, 5000], "p2": [10, 12, 11, 13, 12], "p3": [3, 3, 3, 3, 3]}.items()
        for b, d in zip(["b1", "b2", "b3", "b4", "b5"], series)]
    rows.append(("lab", "b1", "p4", None, 0))
    df = spark.createDataFrame(rows, "env string, batch string, dn string, errors_delta long, "
                                     "discards_delta long")
    got = {(r.batch, r.dn): r for r in models.robust_scores(df).collect()}
    assert ("b1", "p4") not in got
    present = [r for r in rows if r[3] is not None]
    for env, batch, dn, x, _ in present:
        own = [r[3] for r in present if r[2] == dn]
        fab = [r[3] for r in present if r[1] == batch]
        expected = []
        for values in (own, fab):
            med = _lower_median(values)
            mad = _lower_median([abs(v - med) for v in values])
            expected.append(abs(x - med) / (models.MAD_SCALE * mad + 1))
        r = got[(batch, dn)]
        assert r.own_score == pytest.approx(expected[0])
        assert r.fabric_score == pytest.approx(expected[1])
        assert r.score == pytest.approx(max(expected))
    assert max(got.values(), key=lambda r: r.score).dn == "p1"
