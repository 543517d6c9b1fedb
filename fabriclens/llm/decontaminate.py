"""Finding benchmark items inside training documents.

An item is found in a document when the document has at least 80 % of the
item's distinct five-word shingles. Items are short and documents may be long,
so set similarity says little; containment does.

Items are partitioned by size. Each partition has one signature length: every
item is signed with that many of its smallest shingle hashes, its MinHash
values. The length exceeds the shingles that any item of the partition may
lack, so a document that contains the item must have one of them: the search
misses nothing. Documents only look up hashes small enough to be in some
signature. Only for the pairs found this way are the full shingle sets compared,
as rows of one shingle each, so that the work grows with the length of a text.

Items of fewer than five words are looked up among the documents' runs of as many words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.staging import staged
from fabriclens.llm.text_columns import with_shingles, word_array

LEAST_CONTAINED_PERCENT = 80


def sign_items(benchmark: DataFrame) -> DataFrame:
    """``item_id, shingles`` (distinct hashes) and ``signature`` for every item with words."""
    sized = (with_shingles(benchmark, F.lower("text"), "_all")
             .select("item_id", F.sort_array(F.array_distinct("_all")).alias("shingles"))
             .where(F.size("shingles") > 0))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    may_lack = F.floor(largest * (100 - LEAST_CONTAINED_PERCENT) / 100).cast("int")
    return sized.withColumn("signature", F.slice("shingles", F.lit(1), may_lack + 1))


def find_short_items(docs: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared`` where an item, all of ``n`` words, stands in a document."""
    runs = with_shingles(docs.select("doc_id", "text"), F.lower("text"), "_runs", n)
    wanted = with_shingles(items, F.lower("text"), "_runs", n).select("item_id", F.explode("_runs").alias("value"))
    return (runs.select("doc_id", F.explode(F.array_distinct("_runs")).alias("value")).join(wanted, "value")
            .select("doc_id", "item_id", F.lit(1).alias("n_shingles"), F.lit(1).alias("n_shared")))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of document and item where the document contains the item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored. Case does not count. An item of one to four words is one
    shingle, found wherever these words follow each other. Null and blank texts
    match nothing. Rows that repeat an id and a text count once.

    Returns ``doc_id, item_id, n_shingles`` (of the item), ``n_shared`` and
    ``containment``.
    """
    # Within structs, nulls equal each other, so rows without an id take part in the joins.
    items = staged(sign_items(benchmark).distinct().select(
        F.struct("item_id", F.xxhash64("shingles").alias("key")).alias("item"), "shingles", "signature"), "signed-items")
    signed = staged(items.select("item", F.explode("signature").alias("value")), "item-signatures")
    highest = signed.agg(F.max("value")).first()[0]
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("key")).alias("doc"), "text")
    looked_up = with_shingles(texts, F.lower("text"), "own").select("doc", F.explode(F.filter(
        "own", lambda h: h <= F.lit(highest).cast("bigint"))).alias("value"))
    # Stored tables have a known size: Spark broadcasts the signatures if they are small, else it shuffles.
    pairs = staged(looked_up.join(signed, "value").select("doc", "item").distinct(), "possible-leaks")

    own = (with_shingles(texts.join(pairs.select("doc").distinct(), "doc", "left_semi"), F.lower("text"), "own")
           .select("doc", F.explode(F.array_distinct("own")).alias("value")).distinct())
    wanted = pairs.join(items, "item").select(
        "doc", "item", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("value"))
    contained = (wanted.join(own, ["doc", "value"]).groupBy("doc", "item", "n_shingles")
                 .agg(F.count(F.lit(1)).cast("int").alias("n_shared"))
                 .where(100 * F.col("n_shared") >= LEAST_CONTAINED_PERCENT * F.col("n_shingles"))
                 .select("doc.doc_id", "item.item_id", "n_shingles", "n_shared"))
    n_words = F.size(word_array(F.lower("text")))
    short = staged(benchmark.select("item_id", "text", n_words.alias("n")).where(F.col("n").between(1, 4)), "short-items")
    lengths = sorted(row.n for row in short.select("n").distinct().collect())
    found = reduce(DataFrame.unionByName, [
        contained,
        *(find_short_items(docs, short.where(F.col("n") == n), n) for n in lengths)]).distinct()
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows that share an id share the verdict."""
    leaked = staged(find_items(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked")
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which items of ``benchmark`` stand in which ``documents``."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
