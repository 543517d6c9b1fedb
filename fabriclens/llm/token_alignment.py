"""Aligning the tokens of two tokenizers over the same text.

Both tokenise the whole text. The bytes at which tokens of either side start cut it
into stretches, and those at which tokens of both start cut it into groups. The
tokens' bytes are compared with the text, so an alignment never rests on tokens
that stand for something else.

Two tokens are linked when their byte ranges overlap. Over a whole corpus, the
documents that hold a link tell which token of the one vocabulary best stands
for a token of the other, as needed to carry embeddings or logits across.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.packing import tokenizer_path
from fabriclens.llm.staging import staged

#: A table of links up to this size is sent to every executor, about 100 MB.
MOST_BROADCAST_LINKS = 2_000_000
ROWS_PER_BATCH = 500
LINKS_PER_BATCH = 1_000_000
ALIGNED_TYPE = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                "links array<struct<a: int, b: int, times: int>>")


#: How a byte-level tokenizer cuts texts before it merges bytes.
WORD_PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for U+0100 and up.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def load_ranks(byte_level_file: str) -> dict[bytes, int]:
    """The bytes of every entry of a byte-level vocabulary file and its id; special tokens are left out.

    Merges are in the order of the ids, so the ids serve as ranks.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        content = json.load(file)
    special, alphabet = {t["content"] for t in content["added_tokens"]}, byte_level_alphabet()
    return {bytes(alphabet[c] for c in entry): i for entry, i in content["model"]["vocab"].items() if entry not in special}


class Side:
    """One vocabulary: what each token id stands for, and its length in bytes."""

    def __init__(self, data: list[bytes]):
        self.data = data
        self.lengths = np.array([len(x) for x in data])

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """The byte at which each token starts."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths


class Aligner:
    """Aligns a byte-level vocabulary file (a) with a sentence-piece model (b)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        import tiktoken
        self.ranks = load_ranks(byte_level_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a = Side(sorted(self.ranks, key=self.ranks.get))
        self.encoding = tiktoken.Encoding(byte_level_file, pat_str=WORD_PIECES, mergeable_ranks=self.ranks,
                                          special_tokens={})
        self.b = Side([bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                       else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                       for i in range(self.pieces.get_piece_size())])
        self.size = max(len(self.a.data), len(self.b.data))
        #: Each id as text, before another of its side, as the last of a group's first side and as the last of a group.
        self.names = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.size)]

    def groups(self, a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> bytes:
        """The groups as text, ``a1,a2|b1;a3|b2,b3``; ``first_a`` and ``first_b`` are where each group starts."""
        after_a, after_b = np.append(first_a[1:], len(a)), np.append(first_b[1:], len(b))
        names_a, names_b = a.astype(np.int64), b.astype(np.int64)
        names_a[after_a - 1] += self.size
        names_b[after_b - 1] += 2 * self.size
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(first_b, after_a - first_a)] = names_a
        names[np.arange(len(b)) + np.repeat(after_a, after_b - first_b)] = names_b
        return b"".join([self.names[i] for i in names.tolist()])[:-1]

    def document(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Token, group and link counts, the checksum of the groups, and each different link with its number."""
        none = np.zeros(0, np.int64)
        nothing = (0, 0, 0, 0, "", none, none)
        if not text:
            return nothing
        a = self.encoding.encode_to_numpy(" " + text, disallowed_special=())
        pieces, data = self.pieces.encode(text), (" " + text).encode()
        if b"".join([self.a.data[i] for i in a.tolist()]) != data or b"".join([self.b.data[i] for i in pieces]) != data:
            return nothing
        b = np.array(pieces, np.uint32)
        starts_a, starts_b = self.a.starts(a), self.b.starts(b)
        # Between two starts of either side lies one token of each, and each overlapping pair meets in one such stretch.
        is_a, is_b = np.zeros(len(data), bool), np.zeros(len(data), bool)
        is_a[starts_a], is_b[starts_b] = True, True
        stretches = np.flatnonzero(is_a | is_b)
        at_a, at_b = np.cumsum(is_a[stretches]) - 1, np.cumsum(is_b[stretches]) - 1
        both = (is_a & is_b)[stretches]
        joined = self.groups(a, b, at_a[both], at_b[both])
        pairs, times = np.unique(a[at_a].astype(np.int64) << 32 | b[at_b], return_counts=True)
        return (len(a), len(b), int(both.sum()), len(stretches), hashlib.sha256(joined).hexdigest(), pairs, times)


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """One aligner per Python worker, so that tasks profit from earlier ones."""
    return Aligner(byte_level_file, piece_file)


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align every text; one row per document, see ``ALIGNED_TYPE``.

    ``docs`` has ``doc_id, text``; other columns are ignored and repeated rows are
    aligned each. Both tokenizers see the text after one space. A text that is null
    or empty, or that the tokens of one side don't reproduce, has no tokens: its
    numbers are 0, its checksum is empty and it has no links.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_level_file, piece_file)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, n_a, n_b, n_groups, n_links, shas, links, times = zip(*rows)
            pairs = np.concatenate(links)
            fields = [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32),
                      np.concatenate(times).astype(np.int32)]
            entries = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["a", "b", "times"])
            offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in (doc_ids, n_a, n_b, n_groups, n_links)), pa.array(shas, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), entries)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, *tool.document(text.as_py())))
                held += len(rows[-1][-1])
                if len(rows) >= ROWS_PER_BATCH or held >= LINKS_PER_BATCH:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)
    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED_TYPE)


def link_table(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: documents that hold each link, and whether no link of ``a`` is in more."""
    links = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.count(F.lit(1)).alias("docs"))
    links = staged(links, "token-links")
    most = links.groupBy("a").agg(F.max("docs").alias("most"))
    return links.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, most_broadcast: int = MOST_BROADCAST_LINKS) -> DataFrame:
    """Add ``n_best``, the document's links that are best for their ``a``, and ``count_sum`` over its links.

    ``aligned`` is read several times, so it should be stored. The table of links
    grows with the vocabularies rather than the corpus. It is sent to all executors
    while it is small, and joined by shuffling beyond that.
    """
    aligned = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-alignments")
    table = staged(link_table(aligned), "best-token-links")
    if table.count() <= most_broadcast:
        table = F.broadcast(table)
    totals = (aligned.select("_row", F.inline("links")).join(table, ["a", "b"])
              .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                   F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    return (aligned.join(totals, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align all ``documents`` between a byte-level and a sentence-piece vocabulary."""
    aligned = align_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path(),
                              tokenizer_path("piece_bpe_32k.model"))
    return with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
