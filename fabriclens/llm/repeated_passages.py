"""Removing passages that an earlier document already has.

Documents are joined on winnowed anchors: of the ten-word runs in every window
of 50 words, the one with the smallest hash. Two documents that share a window
share its anchor. A match is then extended both ways from the anchor, over the
windows that hold it: first all of them at once, by one hash, and where that
differs, window by window. Matches that touch merge into maximal repeats, all
of at least 50 words.

The table joined on anchors has about one row per 20 words. Copies only look up
the smallest document with the same content, so groups of copies are never
paired up. Windows of very common passages are first compared within many small
shares of their rows, then once more among the smallest documents of the shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabriclens.llm.staging import staged
from fabriclens.llm.words import run_hashes, slices, words_of

WINDOW = 50
ANCHOR = 10
NO_ID = 2**63 - 1
#: From this many windows on, those of one anchor are compared in shares.
CROWD = 2_000
SHARES = 256


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if width > have else values


def anchored_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text, first window, windows, anchor, content."""
    words = words_of(texts)
    n = len(words.hashes)
    if n < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(n - ANCHOR + 1)
    anchors = _sliding_min(run_hashes(words.hashes, at, at + ANCHOR), WINDOW - ANCHOR + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    valid = owner[:len(anchors)] == owner[WINDOW - 1:]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1]) | (owner[1:len(anchors)] != owner[:len(anchors) - 1])
    starts = np.flatnonzero(new)
    marks = np.flatnonzero(np.append(new | ~valid, True))
    ends = marks[np.searchsorted(marks, starts, "right")]
    content = run_hashes(words.hashes, starts, ends + WINDOW - 1)
    text = owner[starts]
    return text, starts - words.first[text], ends - starts, anchors[starts].view(np.int64), content.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        text, *rest = anchored_runs(part.column(2))
        if len(text):
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)), *map(pa.array, rest)],
                ["id", "key", "start", "windows", "anchor", "content"])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct window of the runs listed for a text, with all places where it starts."""
    for part in slices(batches, "text"):
        words = words_of(part.column(2))
        for i, runs in enumerate(part.column(3).to_pylist()):
            at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs])
            crowded = np.repeat([r["crowded"] for r in runs], [r["windows"] for r in runs])
            own = words.hashes[words.first[i]:words.first[i + 1]]
            hashes = run_hashes(own, at, at + WINDOW).view(np.int64)
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()),
                                              pa.array(at[order], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part.column(0)[i], len(first)), pa.repeat(part.column(1)[i], len(first)),
                 starts, pa.array(ordered[first]), pa.array(crowded[order][first])],
                ["id", "key", "starts", "window", "crowded"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the listed runs of windows; other words are joined by one space."""
    for part in slices(batches, "text"):
        totals, gone, texts = [], [], []
        for text, runs in zip(part.column(1), part.column(2).to_pylist()):
            words = (text.as_py() or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs or ():
                change[run["start"]] += 1
                change[run["start"] + run["windows"] + WINDOW - 1] -= 1
            keep = np.cumsum(change[:-1]) == 0
            totals.append(len(words))
            gone.append(len(words) - int(keep.sum()))
            texts.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if gone[-1] else words).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(texts, pa.string())], ["others", "text", "n_words", "n_removed", "kept"])


def _seen_before(windows: DataFrame) -> DataFrame:
    """The rows whose window also stands in a document with a smaller id.

    Crowded windows are dealt into shares. Only the smallest document of each
    share, at most one for each share, can still be the first of all.
    """
    share = F.when(F.col("crowded"), F.pmod(F.xxhash64("id"), F.lit(SHARES))).otherwise(0)
    leads = F.col("first") == F.col("id")
    return (windows.withColumn("share", share)
            .withColumn("first", F.min("id").over(Window.partitionBy("window", "share")))
            .where(~leads | F.col("crowded"))
            .withColumn("share", F.when(leads, -1).otherwise(F.col("share")))
            .withColumn("first", F.least("first", F.min("id").over(Window.partitionBy("window", "share"))))
            .where(F.col("first") < F.col("id")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop every word covered by a 50-word window that a document with a smaller id also has.

    ``docs`` has ``doc_id, text``. Windows are judged on the texts as given. Null
    texts have no words. A null id counts as larger than all others. Rows that share
    an id never remove anything from each other.

    Returns one row per row of ``docs``: ``others`` (a struct of all columns but the
    text), ``text`` as given, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by one space.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("others")
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("key"), "text")
    runs = rows.mapInArrow(_runs, "id bigint, key bigint, start bigint, windows bigint, anchor bigint, content bigint")
    anchor, content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    found = staged(
        runs.withColumns({"least": F.min("id").over(anchor), "most": F.max("id").over(anchor),
                          "one": F.min("content").over(anchor) == F.max("content").over(anchor),
                          "first": F.min("id").over(content),
                          "crowded": F.sum("windows").over(anchor) >= CROWD})
        .where((F.col("least") < F.col("most")) & ((F.col("first") < F.col("id")) | ~F.col("one")))
        .select("id", "key", "start", "windows", "crowded", (F.col("first") < F.col("id")).alias("copied")), "shared-runs")
    run = F.struct("start", "windows")
    undecided = (found.where(~F.col("copied")).groupBy("id", "key")
                 .agg(F.collect_set(F.struct("start", "windows", "crowded")).alias("runs")))
    windows = (rows.join(undecided, ["id", "key"]).select("id", "key", "text", "runs")
               .mapInArrow(_open_windows, "id bigint, key bigint, starts array<bigint>, window bigint, crowded boolean"))
    repeated = (_seen_before(windows)
                .select("id", "key", F.explode("starts").alias("start"), F.lit(1).cast("long").alias("windows")))
    gone = staged(found.where("copied").select("id", "key", "start", "windows").unionByName(repeated)
                  .groupBy("id", "key").agg(F.collect_set(run).alias("runs")), "repeated-runs")
    whole = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("key"), others, "text")
    ready = whole.join(gone, ["id", "key"], "left").select("others", "text", "runs")
    schema = (StructType([ready.schema["others"], ready.schema["text"]])
              .add("n_words", "long").add("n_removed", "long").add("kept", "string"))
    return ready.mapInArrow(_cut, schema)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, all columns kept.

    Texts that lose nothing stay as they are, white space included. ``n_chars``,
    if there is such a column, follows the text.
    """
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeats(docs).select(
        *[own.get(name, F.col("others").getField(name)).alias(name) for name in docs.columns])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all ``documents`` once repeated passages are gone."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "others.doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
