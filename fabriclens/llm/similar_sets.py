"""Grouping documents whose sets of five-word shingles are nearly equal.

Two documents link when their sets have a Jaccard similarity of 0.8 or more; a
group is what links connect. The work goes from all documents to few pairs:

1. Documents with the same set are one class and count once from here on.
2. PartEnum signatures find the classes that can have a partner. Sets are banded
   by size. A band's shingle domain is partitioned into more parts than two
   linked sets of the band can differ in, and subsets of the parts are hashed:
   single ones, in a fixed order, one more than the allowed differences. Linked
   sets share such a signature for certain.
3. Within a large group of near copies, pairs would grow with its square.
   Classes with partners therefore meet on their rarest shingles, first with the
   most central class of each meeting only. What that links needs no more pairs;
   only classes still apart are compared with each other. The smaller of two linked
   sets has a common shingle within the first ninth of its own, rarest first, so
   pages that share a template but too little else never meet.
4. Every pair is verified on the full sets before it becomes a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabriclens.llm.staging import staged
from fabriclens.llm.words import mix, slices, words_of
from fabriclens.operators.graph import connected_components

SHINGLE = 5
NO_ID = 2**63 - 1
#: Counters for how common shingles are; they only order shingles.
COUNTERS = 1 << 20
#: Counters that travel together, as one row.
BLOCK = 1 << 10
#: Classes with partners are broadcast to pick their texts, up to this many; beyond, they are joined.
BROADCAST_CLASSES = 1_000_000
_WEIGHTS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than five words are one shingle."""
    words = words_of(texts, lower=True)
    h = words.hashes
    runs = np.zeros(max(0, len(h) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs += h[k:len(h) - SHINGLE + 1 + k] * _WEIGHTS[k] if len(runs) else 0
    runs = mix(runs)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE:
            sets.append(np.unique(runs[first:last - SHINGLE + 1]))
        elif last > first:
            own = h[first:last] * _WEIGHTS[:last - first]
            sets.append(mix(np.array([own.sum() + np.uint64(last - first)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5DEECE66D)).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def signatures(shingles: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set; any set with similarity 0.8 or more shares one.

    Linked sets of sizes a and b differ in at most (a + b) / 9 shingles, so in no
    more than a quarter of either size. A set joins the band of its own octave of
    sizes, and the one below if a partner may be there. Where so few parts hold
    shingles that linked sets may share none, finer partitions follow.
    """
    size = len(shingles)
    allowed = size // 4
    octave = size.bit_length() - 1
    out = []
    for band in (octave, octave - 1) if 4 * size <= 5 << octave else (octave,):
        parts, level = max(int(0.7 * 2 ** max(band, 0)) + 1, 4 << max(band, 0) if band < 6 else 0), 0
        while True:
            part = shingles % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            own = part[order]
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            content = np.add.reduceat(mix(shingles[order]), starts)
            found = mix(content + np.uint64((band + 2) * 64 + level) * np.uint64(0x9E3779B97F4A7C15) + own[starts])
            if len(found) > allowed:
                out.append(np.partition(found, allowed)[:allowed + 1])
                break
            out.append(found)
            parts, level = parts * 4 + 1, level + 1
    return np.concatenate(out).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = shingle_sets(part.column(1))
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), part.column(2),
             part.column(3)], ["id", "n_shingles", "class", "row", "key"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = [s for s in shingle_sets(part.column(1)) if len(s)]
        if sets:
            signed = [signatures(s) for s in sets]
            keys = np.repeat([set_key(s) for s in sets], [len(x) for x in signed])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed)), pa.array(keys, pa.int64())],
                                             ["signature", "class"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for part in slices(batches, "text"):
        found = np.concatenate(shingle_sets(part.column(0))) % np.uint64(COUNTERS)
        counts += np.bincount(found.astype(np.int64), minlength=COUNTERS)
    blocks = counts.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                                     ["block", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each block; all rows of a block must be in one partition."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                      pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "counts"])


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many texts of ``sets`` have a shingle of each counter."""
    tallies = staged(sets.select("text").mapInArrow(_tally, "block bigint, counts binary").repartition("block")
                     .mapInArrow(_add_up, "block bigint, counts binary"), "shingle-counts").toArrow()
    common = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for block, counts in zip(tallies.column("block").to_pylist(), tallies.column("counts").to_pylist()):
        common[block] = np.frombuffer(counts, np.int64)
    return common.ravel()


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text_a"):
        keep = []
        for a, b in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3))):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= 80 * (len(a) + len(b) - shared))
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """The pairs ``a, b`` of classes whose sets are similar enough."""
    with_a = pairs.join(sets.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(sets.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
    return staged(with_b.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a bigint, b bigint"), name)


def _can_link(size_a: Column, at_a: Column, size_b: Column, at_b: Column) -> Column:
    """Whether two sets may be similar when their first common shingle stands at these places."""
    return 9 * F.least(size_a - at_a, size_b - at_b) >= 4 * (size_a + size_b)


def _may_be_smaller(size: Column, at: Column) -> Column:
    """Whether a set may link with one of its own size or more whose first common shingle stands here."""
    return 9 * at <= size


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, row, extra`` for every row of ``docs``.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``component_id`` is
    the smallest ``doc_id`` that links reach, itself included. Texts without words
    have an empty set and link with nothing, nor do null texts. A null ``doc_id``
    counts as larger than all others and stays null where a group has no other.
    ``row`` is the row's ``monotonically_increasing_id``; ``extra`` marks all rows of
    a group but one with its smallest ``doc_id``.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text",
                       F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("key"))
    described = staged(rows.mapInArrow(
        _describe, "id bigint, n_shingles bigint, class bigint, row bigint, key bigint"), "shingle-sets")
    by_signature = Window.partitionBy("signature")
    partnered = (rows.select("id", "text").mapInArrow(_sign, "signature bigint, class bigint")
                 .withColumns({"least": F.min("class").over(by_signature), "most": F.max("class").over(by_signature)})
                 .where("least < most").select("class").distinct())
    members = staged(described.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "key")).alias("one"))
                     .join(partnered, "class").select("class", "one.*"), "classes-with-partners")
    if members.count() <= BROADCAST_CLASSES:
        members = F.broadcast(members)
    sets = staged(rows.join(members, ["id", "key"]).select("class", "text"), "partnered-texts")

    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingles of which linked sets share at least one, with their places in the order."""
        for part in slices(batches, "text"):
            out = []
            for key, shingles in zip(part.column(0).to_pylist(), shingle_sets(part.column(1))):
                n = len(shingles) - -(-4 * len(shingles) // 5) + 1
                order = np.lexsort((shingles, shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))[:n]
                out.append((np.full(n, key), np.full(n, len(shingles)), shingles[order].view(np.int64), np.arange(n)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)],
                                             ["class", "size", "shingle", "place"])
    meetings = staged(
        sets.mapInArrow(rarest, "class bigint, size bigint, shingle bigint, place bigint")
        .withColumn("centre", F.min(F.struct("place", "class", "size")).over(Window.partitionBy("shingle")))
        .withColumn("near", _may_be_smaller(F.col("size"), F.col("place")))
        .withColumns({"met": F.count(F.lit(1)).over(Window.partitionBy("shingle")),
                      "any_near": F.max("near").over(Window.partitionBy("shingle"))})
        .where("met > 1 and any_near"), "meetings")
    centre = F.col("centre")
    first = (meetings.where((F.col("class") != centre["class"])
                            & _can_link(F.col("size"), F.col("place"), centre["size"], centre["place"]))
             .select(F.col("class").alias("a"), centre["class"].alias("b")).distinct())
    links = _links(first, sets, "central-links")
    joined = connected_components(sets.select("class"), links, [], node="class")

    placed = staged(meetings.join(joined.select("class", "component"), "class").withColumns({
        "low": F.min("component").over(Window.partitionBy("shingle")),
        "high": F.max("component").over(Window.partitionBy("shingle"))}).where("low < high"), "apart")
    a, b = placed.where("near").alias("a"), placed.alias("b")
    once = (F.col("a.component") < F.col("b.component")) | (~F.col("b.near") & (F.col("a.component") > F.col("b.component")))
    second = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & once
                     & _can_link(F.col("a.size"), F.col("a.place"), F.col("b.size"), F.col("b.place")))
              .select(F.least("a.class", "b.class").alias("a"), F.greatest("a.class", "b.class").alias("b")).distinct())
    more = _links(second, sets, "other-links")
    if not more.isEmpty():
        joined = connected_components(sets.select("class"), links.unionByName(more), [], node="class")
    groups = joined.select("class", F.col("component").alias("group"))
    classes = described.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "row")).alias("least"))
    leaders = staged(
        classes.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
        .withColumn("leader", F.min("least").over(Window.partitionBy("group")))
        .select("class", "leader"), "group-leaders")
    component = F.coalesce("leader.id", "id")
    return described.join(leaders, "class", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_shingles",
        F.when(component != NO_ID, component).alias("component_id"), "row",
        F.coalesce(F.col("leader.row") != F.col("row"), F.lit(False)).alias("extra"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that are similar to an earlier one.

    ``docs`` must give its rows in the same order whenever it is read, as stored tables do.
    """
    extra = staged(group_similar(docs).where("extra").select("row"), "similar-rows")
    # The documents stand in a column of their own, so that none of theirs can clash.
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    return numbered.join(extra, "row", "left_anti").select("doc.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all ``documents`` by similarity of their five-word shingles."""
    return group_similar(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "n_shingles", "component_id")
