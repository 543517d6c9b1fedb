"""Quality scores by votes of the most similar labelled documents.

A text is described by its terms: words, pairs of words and runs of four
characters, hashed into buckets and weighted by TF-IDF. Latent-semantic analysis,
a truncated SVD of the labelled texts, turns them into short vectors. Further
columns describe the style: how often each run of three character kinds occurs
(letter cases, digits, spaces, line breaks, and groups of punctuation marks), and
how words repeat. The labelled vectors are sent to every task, which computes the
exact cosine of every document with all of them, block by block. The nearest ones
vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.staging import staged
from fabriclens.llm.words import mix, slices, text_bytes, words_of

#: Labelled documents that vote at most; a sample by hash when there are more.
MOST_LABELLED = 6_000
TERM_DIMENSIONS = 64
STYLE_DIMENSIONS = 48
#: Rounds that bring the random start of the truncated SVD close to the main directions.
SVD_ROUNDS = 4
#: How much the style's vector is longer than that of the terms.
STYLE_WEIGHT = 1.4
NEIGHBOURS = 25
BLOCK = 1024
THRESHOLD = 0.3

#: Buckets of words, then of word pairs, then of character runs; all bucket numbers fit 16 bits.
WORD_BUCKETS, PAIR_BUCKETS, RUN_BUCKETS = 1 << 15, 1 << 14, 1 << 14
BUCKETS = WORD_BUCKETS + PAIR_BUCKETS + RUN_BUCKETS

_SMALL = np.arange(256, dtype=np.uint32)
_SMALL[65:91] += 32

#: Bytes of each character kind; letters beyond ASCII count as small ones.
_GROUPS = [b" \t\r\x0b\x0c", b"\n", bytes(range(65, 91)), bytes(range(48, 58)), b".,;:", b"!?", b"|", b"#$%&*<>"]
_KINDS = len(_GROUPS) + 2
_KIND = np.full(256, _KINDS - 1, np.int64)
_KIND[[*range(97, 123), *range(128, 256)]] = _KINDS - 2
for _at, _group in enumerate(_GROUPS):
    _KIND[list(_group)] = _at
#: Distances at which a word is compared with the one before, plus the share of repeated words.
_REPEATS = 8
STYLES = _KINDS ** 3 + _REPEATS

#: The buckets of a text's terms in order, and the logarithmic count of each.
Terms = tuple[np.ndarray, np.ndarray]


def text_terms(texts: pa.Array) -> list[Terms]:
    """The hashed terms of every text. Case does not count."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, lower=True)
    of_word = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.uint16)
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])
    of_pair = (pairs % np.uint64(PAIR_BUCKETS) + np.uint64(WORD_BUCKETS)).astype(np.uint16)
    small = _SMALL[data]
    runs = small[:-3] | small[1:-2] << 8 | small[2:-1] << 16 | small[3:] << 24 if len(small) > 3 else small[:0]
    of_run = ((runs * np.uint32(0x9E3779B1) >> 18) + np.uint32(WORD_BUCKETS + PAIR_BUCKETS)).astype(np.uint16)
    out = []
    for i in range(len(texts)):
        first, end = words.first[i], words.first[i + 1]
        buckets, counts = np.unique(np.concatenate([
            of_word[first:end], of_pair[first:max(first, end - 1)],
            of_run[offsets[i]:max(offsets[i], offsets[i + 1] - 3)]]), return_counts=True)
        out.append((buckets, 1 + np.log(counts, dtype=np.float32)))
    return out


def fit_terms(texts: list[Terms], dimensions: int = TERM_DIMENSIONS) -> np.ndarray:
    """A projection of term counts onto the first right singular vectors of ``texts``, with rare terms weighted up."""
    found = np.zeros(BUCKETS, np.int64)
    for buckets, _ in texts:
        found[buckets] += 1
    weights = np.log((1 + len(texts)) / (1 + found)).astype(np.float32) + 1
    ends = np.cumsum(found)
    free, numbers, values = ends - found, np.empty(ends[-1], np.uint16), np.empty(ends[-1], np.float16)
    rows = []
    for number, (buckets, counts) in enumerate(texts):
        row = _unit((counts * weights[buckets])[None])[0].astype(np.float16)
        rows.append((buckets, row))
        numbers[free[buckets]], values[free[buckets]] = number, row
        free[buckets] += 1
    columns = list(zip(np.split(numbers, ends[:-1]), np.split(values, ends[:-1])))
    space = np.random.default_rng(0).standard_normal((BUCKETS, dimensions), np.float32)
    for _ in range(SVD_ROUNDS):
        space = weighted_sums(columns, np.linalg.qr(weighted_sums(rows, space))[0])
    squares, axes = np.linalg.eigh(space.T @ space)
    real = squares > 1e-6 * squares[-1]
    return weights[:, None] * (space @ (axes[:, real] / np.sqrt(squares[real])))


def weighted_sums(parts: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray) -> np.ndarray:
    """For each pair of row numbers and weights, the weighted sum of these rows of ``table``."""
    out = np.empty((len(parts), table.shape[1]), np.float32)
    rows = np.empty((max((len(numbers) for numbers, _ in parts), default=0), table.shape[1]), np.float32)
    for total, (numbers, weights) in zip(out, parts):
        np.matmul(weights.astype(np.float32), table.take(numbers, 0, rows[:len(numbers)], "clip"), out=total)
    return out


def text_styles(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character-kind runs and of repeated words, as square roots."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, lower=True)
    kinds = _KIND[data]
    runs = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:] if len(kinds) > 2 else kinds[:0]
    out = np.zeros((len(texts), STYLES), np.float32)
    for i in range(len(texts)):
        counts = np.bincount(runs[offsets[i]:max(offsets[i], offsets[i + 1] - 2)], minlength=_KINDS ** 3)
        own = words.hashes[words.first[i]:words.first[i + 1]]
        out[i, :-_REPEATS] = counts / max(1, offsets[i + 1] - offsets[i])
        if len(own) > 1:
            for lag in range(1, _REPEATS):
                out[i, lag - _REPEATS] = np.mean(own[lag:] == own[:-lag]) if len(own) > lag else 0
            out[i, -_REPEATS] = 1 - len(np.unique(own)) / len(own)
    return np.sqrt(out)


def fit_styles(styles: np.ndarray, dimensions: int = STYLE_DIMENSIONS) -> np.ndarray:
    """A projection onto the main directions of the labelled texts, with rare styles weighted up."""
    weights = 1 / (np.sqrt(np.mean(styles ** 2, axis=0)) + 0.02)
    scaled = styles * weights
    _, vectors = np.linalg.eigh(scaled.T @ scaled)
    return weights[:, None].astype(np.float32) * vectors[:, ::-1][:, :dimensions].astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def text_vectors(terms: list[Terms], styles: np.ndarray, term_space: np.ndarray,
                 style_space: np.ndarray) -> np.ndarray:
    """Unit vectors of texts from their terms and style."""
    return _unit(np.hstack([_unit(weighted_sums(terms, term_space)), STYLE_WEIGHT * _unit(styles @ style_space)]))


def vote(vectors: np.ndarray, labelled: np.ndarray, labels: np.ndarray,
         neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Mean label of each vector's nearest labelled vectors, weighted by similarity.

    A vector of zeros, as of an empty text, is near none and gets the mean of all labels.
    """
    scores = np.empty(len(vectors))
    k = min(neighbours, len(labels))
    for at in range(0, len(vectors), BLOCK):
        cosines = vectors[at:at + BLOCK] @ labelled.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1).astype(float), 1e-6) ** 8
        scores[at:at + BLOCK] = (weights * labels[nearest]).sum(1) / weights.sum(1)
    return np.clip(np.where(vectors.any(axis=1), scores, labels.mean()), 0, 1)


def score_quality(docs: DataFrame, labels: DataFrame, learned: Column) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely label 1 is, from 0 to 1.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, quality``; other
    columns are not read. Votes come only from labelled rows where ``learned``,
    a condition on ``doc_id``, holds. Null texts count as empty. Rows without a
    label, id or known label value don't vote. Without any votes every score is 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).where(learned)
    sample = staged(usable.select("doc_id", "quality").distinct()
                    .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MOST_LABELLED), "labelled-sample")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            terms, styles = text_terms(part.column(1)), text_styles(part.column(1)).astype(np.float16)
            columns = [[buckets.tobytes() for buckets, _ in terms],
                       [counts.astype(np.float16).tobytes() for _, counts in terms], [row.tobytes() for row in styles]]
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, pa.binary()) for c in columns]],
                                             ["quality", "buckets", "counts", "styles"])
    voters = staged(texts.mapInArrow(describe, "quality int, buckets binary, counts binary, styles binary"),
                    "labelled-features").toArrow()
    if not len(voters):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    buckets, counts, styles = ([np.frombuffer(x.as_buffer(), kind) for x in voters.column(name)] for name, kind in (
        ("buckets", np.uint16), ("counts", np.float16), ("styles", np.float16)))
    terms, styles = list(zip(buckets, counts)), np.stack(styles).astype(np.float32)
    spaces = fit_terms(terms), fit_styles(styles)
    shared = docs.sparkSession.sparkContext.broadcast(
        (spaces, text_vectors(terms, styles, *spaces), voters.column("quality").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces, labelled, marks = shared.value
        for part in slices(batches, "text"):
            blocks = [part.column(1)[at:at + BLOCK] for at in range(0, len(part), BLOCK)]
            scores = np.concatenate([vote(text_vectors(text_terms(texts), text_styles(texts), *spaces), labelled, marks)
                                     for texts in blocks])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``; one in five, by the checksum of its id, never votes."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/labels.parquet"), fold != 0)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
