"""Packing tokenised documents into training sequences of one length.

A document that is longer than a window is first cut into full windows. What is
left over, and every short document, goes into the tightest open window that
still has room, longest pieces first (best-fit decreasing). A segment tree over
the remaining capacity finds that window in a few steps.

Each task packs the pieces of its own rows in blocks of ``PIECES_PER_BLOCK``,
so nothing is shuffled and memory stays bounded. A block leaves little room
unused, as it holds thousands of pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 1024
SEPARATOR_ID = 0
PIECES_PER_BLOCK = 16_384
BYTES_PER_BLOCK = 1 << 25
CACHED_RUNS = 300_000
PACKED_TYPE = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
               "sequence_id bigint, offset bigint, sequence_tokens bigint")

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02c1"
_MARK = r"\x00-\x08\x0e-\x1f!-/:-@\[-`{-\x7f"
#: Runs that a byte-level tokenizer never joins: Latin letters, digits or ASCII marks with the space before them, a
#: contraction's end, or white space. Before any other character they may go on, so there the rest of the word is one
#: run. Encoded one by one they give the ids of the whole text.
_RUNS = re.compile(f"'(?:[stmd]|re|ve|ll)|(?: ?[{_LETTER}]++| ?[0-9]++| ?[{_MARK}]++)(?![^\\x00-\\x7f{_LETTER}])"
                   f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class RunTokenizer:
    """Encodes texts with a byte-level vocabulary file and remembers the ids of frequent runs."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers.

        A special token's string in the text gives that token, as the library has it.
        """
        if any(token in text for token in self.special):
            # Such a token also splits the white space before it, so the text is encoded whole.
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > CACHED_RUNS:
            self.known, self.before = {}, self.known
        runs = _RUNS.findall(text)
        others = []
        for run in set(runs).difference(self.known):
            if run in self.before:
                self.known[run] = self.before[run]
            elif run.isascii() and run.isprintable():
                # One piece, which goes straight to the merges. Only the space has another character there.
                self.known[run] = b"".join([self.packed[token.id] for token in self.model.tokenize(run.replace(" ", "\u0120"))])
            else:
                others.append(run)
        if others:
            for run, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
                self.known[run] = b"".join([self.packed[i] for i in found.ids])
        return b"".join(map(self.known.__getitem__, runs))


@lru_cache(maxsize=1)
def run_tokenizer(path: str) -> RunTokenizer:
    """One tokenizer per Python worker, so that tasks profit from earlier ones."""
    return RunTokenizer(path)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose nodes count those below."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of ``length`` or more."""
        node = length + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += n
            node >>= 1


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int], list[int]]:
    """Window and offset of each piece, and how full each window gets."""
    places, offsets, filled = [0] * len(lengths), [0] * len(lengths), []
    open_windows = OpenWindows(window)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity, target = open_windows.take_tightest(lengths[piece]) or (window, len(filled))
        if target == len(filled):
            filled.append(0)
        places[piece], offsets[piece] = target, filled[target]
        filled[target] += lengths[piece]
        if capacity > lengths[piece]:
            open_windows.put(capacity - lengths[piece], target)
    return places, offsets, filled


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Cut and place every document; one row per piece, see ``PACKED_TYPE``.

    ``docs`` has ``doc_id, text``; other columns are ignored. A document is its
    text's ids and then the separator, so a null or empty text is the separator
    alone. Repeated rows are packed once each. ``ids`` are little-endian
    unsigned 32-bit numbers, ``start`` counts the document's ids before the
    piece, and ``offset`` is the piece's place in its sequence.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = run_tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []
        held = 0

        def place() -> pa.RecordBatch:
            nonlocal sequence
            places, offsets, filled = best_fit([len(p[2]) // 4 for p in pieces], window)
            doc_ids, starts, ids, totals = zip(*pieces)
            lengths = [len(x) // 4 for x in ids]
            columns = [doc_ids, starts, lengths, ids, totals, [sequence + k for k in places], offsets,
                       [filled[k] for k in places]]
            sequence += len(filled)
            kinds = [pa.binary() if k == 3 else pa.int64() for k in range(8)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + SEPARATOR_ID.to_bytes(4, "little")
                for at in range(0, len(ids), 4 * window):
                    pieces.append((doc_id, at // 4, ids[at:at + 4 * window], len(ids) // 4))
                held += len(ids)
                if len(pieces) >= PIECES_PER_BLOCK or held >= BYTES_PER_BLOCK:
                    yield place()
                    pieces, held = [], 0
        if pieces:
            yield place()
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_TYPE)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all ``documents`` and give each piece's place and the checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_tokens")
