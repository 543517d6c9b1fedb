"""Scoring texts with language models learned from the corpus.

Two models score every text. The word model adds one to the count of each word
seen in training. The subword model gives a word the summed probability of all
ways to cut it into pieces of an existing vocabulary: a forward recursion over
the word's characters, in log space, so that no single segmentation decides.

The pieces' weights start from the scores that the vocabulary file has and are
then fitted once to the corpus, by how often each piece is expected in the
training words. As no piece spans white space, a text's probability is the
product over its words, and each distinct word is worked out only once.

The most frequent words are kept by every task; they cover most of any text.
All other words are looked up with a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.staging import staged

#: Words that each task keeps with their scores; the rest are joined.
FREQUENT_WORDS = 100_000
FLUSH_WORDS = 400_000
END = b""
WORD_START = "▁"


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tuple[dict[str, int], np.ndarray]:
    """Pieces of a vocabulary file by number, and the weight that their scores give them.

    Scores that are log probabilities are used as such. Scores that only rank
    the pieces (0, -1, -2, ...) give weights in proportion to one over the rank.
    Byte pieces stand for characters outside the vocabulary.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not model.is_control(i)}
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    ranked = bool(np.all(scores == np.round(scores)))
    weights = 1 / (2.7 - scores) if ranked else np.exp(scores)
    used = np.zeros(len(scores), bool)
    used[list(pieces.values())] = True
    weights = np.where(used, weights, 0)
    return pieces, np.log(np.maximum(weights / weights.sum(), 1e-12))


def _log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    top = max(terms)
    return top + math.log(sum([math.exp(t - top) for t in terms]))


class Lattice:
    """All segmentations of a word, weighted by log weights of the pieces.

    ``arcs[end]`` has the start, weight and pieces of every step that ends
    there, ``ahead[end]`` the log of the summed weight of all ways to get there.
    Both depend only on what precedes, so they are kept for the letters that
    the next word shares: give words in sorted order.
    """

    def __init__(self, pieces: dict[str, int], log_weights: np.ndarray):
        self.pieces, self.weights = pieces, log_weights.tolist()
        self.tails = {piece[k:] for piece in pieces for k in range(len(piece))}
        self.word, self.arcs, self.ahead = "", [[]], [0.0]

    def _walk(self, word: str) -> None:
        shared = len(os.path.commonprefix((word, self.word)))
        self.word, arcs, ahead = word, self.arcs, self.ahead
        del arcs[shared + 1:], ahead[shared + 1:]
        pieces, weights, tails = self.pieces, self.weights, self.tails
        for end in range(shared + 1, len(word) + 1):
            into = []
            for start in range(end - 1, -1, -1):
                tail = word[start:end]
                if tail in pieces:
                    into.append((start, weights[pieces[tail]], (pieces[tail],)))
                elif start == end - 1:
                    run = tuple(pieces[f"<0x{b:02X}>"] for b in tail.encode())
                    into.append((start, sum([weights[p] for p in run]), run))
                if tail not in tails:
                    break
            arcs.append(into)
            ahead.append(_log_sum([ahead[start] + weight for start, weight, _ in into]))

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the summed probability of the word's segmentations."""
        self._walk(WORD_START + word.decode())
        return self.ahead[-1]

    def add_expected(self, word: bytes, count: int, expected: list[float]) -> None:
        """Add how often each piece is expected in ``count`` copies of the word."""
        self._walk(WORD_START + word.decode())
        ahead, share = self.ahead, [0.0] * len(self.ahead)
        share[-1] = float(count)
        for end in range(len(share) - 1, 0, -1):
            if share[end]:
                for start, weight, run in self.arcs[end]:
                    part = share[end] * math.exp(ahead[start] + weight - ahead[end])
                    share[start] += part
                    for piece in run:
                        expected[piece] += part


def _texts_to_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def count_words(docs: DataFrame, learned: Column) -> DataFrame:
    """``word, n`` over all of ``docs``: how often each word occurs in rows where ``learned`` holds.

    Words of other rows have a row too, with a count of 0 if training lacks them.
    The empty word stands for the end of a text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch
        for batch in batches:
            for text, use in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                words = _texts_to_words(text.as_py())
                if use:
                    counts.update(words)
                    counts[END] += 1
                else:
                    for word in words:
                        if word not in counts:
                            counts[word] = 0
                if len(counts) > FLUSH_WORDS:
                    yield flush()
        if counts:
            yield flush()
    partial = docs.select("text", learned.alias("use")).mapInArrow(count, "word binary, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, vocabulary_file: str) -> np.ndarray:
    """Log weights of the vocabulary's pieces after one fit to the counted words.

    Every piece gets half an occurrence more than expected, so none is ruled out.
    Each task sends one number per piece that it met.
    """
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, weights = vocabulary(vocabulary_file)
        lattice, sums = Lattice(pieces, weights), [0.0] * len(weights)
        for batch in batches:
            for word, n in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                lattice.add_expected(word, n, sums)
        expected = np.array(sums)
        met = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(expected[met])], ["piece", "n"])
    sums = (words.where((F.col("n") > 0) & (F.col("word") != F.lit(END)))
            .mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")))
    pieces, start = vocabulary(vocabulary_file)
    counts = np.zeros(len(start))
    counts[list(pieces.values())] = 0.5
    for row in sums.collect():
        counts[row.piece] += row.n
    return np.log(np.maximum(counts / counts.sum(), 1e-300))


def score_texts(docs: DataFrame, learned: Column, vocabulary_file: str,
                frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``docs`` with both models, learned from rows where ``learned`` holds.

    ``docs`` has ``doc_id, text``; other columns only serve ``learned``, where
    null means no. A-Z counts as a-z. A null or blank text has one token, its
    end. Repeated rows get a row each. Without any training text all words are
    unknown.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score`` and
    ``score``; both scores are log10 probabilities.
    """
    use = F.coalesce(learned, F.lit(False))
    counted = staged(count_words(docs, use), "word-counts")
    total, distinct, ends = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1)),
        F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("n"))), F.lit(0))).first()
    log_weights = fit_pieces(counted, vocabulary_file)
    end_share = (ends + 1) / (total + 2)
    go_on = math.log10(1 - end_share)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary(vocabulary_file)[0], log_weights)
        for batch in batches:
            batch = batch.sort_by("word")
            scores = [go_on + lattice.log_probability(word) / math.log(10) if word else math.log10(end_share)
                      for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             ["word", "n", "score"])
    scored = staged(counted.mapInArrow(weigh, "word binary, n bigint, score double"), "word-scores")
    top = scored.where("n > 0").orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (top.column("word").to_pylist(), top.column("n").to_numpy(), top.column("score").to_numpy()))
    base_of = _base_score(total, distinct)

    rows = docs.select("doc_id", "text", use.alias("learned")).withColumn("row", F.monotonically_increasing_id())
    parts = rows.select("row", "doc_id", "learned", "text").mapInArrow(
        _score_frequent(shared, base_of, ends),
        "row bigint, doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, "
        "score double, word binary, times bigint")
    parts = staged(parts, "text-parts")
    rare = (parts.where(F.col("word").isNotNull()).select("row", "word", "times")
            .join(scored, "word")
            .groupBy("row").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))).alias("more_base"),
                F.sum(F.col("times") * F.col("score")).alias("more_score")))
    zero = F.lit(0)
    return (parts.where(F.col("word").isNull()).join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score")))


def _base_score(total: int, distinct: int) -> Callable[[np.ndarray], np.ndarray]:
    return lambda n: np.log10((n + 1) / (total + distinct + 1))


def _score_frequent(shared, base_of: Callable, ends: int) -> Callable:
    """Per text one row with the sums over frequent words, and one row per other word in it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, scores = shared.value
        known = dict(zip(words, zip(base_of(counts).tolist(), scores.tolist())))
        end = known.get(END)
        names = ["row", "doc_id", "learned", "n_tokens", "n_known", "base_score", "score", "word", "times"]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                 pa.binary(), pa.int64()]
        for batch in batches:
            out: list[tuple] = []
            texts = batch.column(3).cast(pa.binary())
            for row, doc_id, learned, text in zip(*(batch.column(k).to_pylist() for k in range(3)), texts):
                found = _texts_to_words(text.as_py())
                found.append(END)
                n_known, base, total = 0, 0.0, 0.0
                rest: dict[bytes, int] = defaultdict(int)
                for word in found:
                    pair = known.get(word)
                    if pair is None:
                        rest[word] += 1
                    else:
                        n_known += 1
                        base += pair[0]
                        total += pair[1]
                out.append((row, doc_id, learned, len(found), n_known, base, total, None, None))
                out += [(row, None, None, None, None, None, None, word, n) for word, n in rest.items()]
                if len(out) > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    return score


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``; one in seven, by the checksum of its id, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored = score_texts(spark.read.parquet(f"{root}/documents.parquet"), fold != 2,
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
