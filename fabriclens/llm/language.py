"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a zstandard dictionary holds the plain content of labelled texts; a text is
encoded with every dictionary, and the smallest result names the language. Texts
are lower-cased and stripped of digits and marks first, and encoded in blocks, so
that the dictionary and not the text's own repetitions decides, however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The dictionaries are fitted on a bounded sample of the labelled rows: per
#: language so many texts, each giving a piece of so many characters.
TEXTS_PER_LANGUAGE = 64
PIECE_CHARS = 2000
MOST_LANGUAGES = 400

UNDETERMINED = "und"
LEVEL = 6
BLOCK_BYTES = 4096
LEAST_MARGIN = 0.01
IDENTIFIED_TYPE = "doc_id bigint, lang string, nearest string, score double, margin double"

#: Runs of ASCII and Latin-1 characters that are no letters.
_MARKS = re.compile("[\x00-@\\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]+")


def letters_only(text: str) -> bytes:
    """The text in lower case, with a space for each run of digits, marks or white space."""
    return _MARKS.sub(" ", text.lower()).strip().encode()


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Dictionary content per language, most frequent language first.

    ``labelled`` has ``doc_id, text, lang``. Rows without a text or language teach
    nothing. A hash of ``doc_id`` picks the texts, and where each one's piece starts.
    """
    known = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not sizes:
        return {}
    # Drawing three times as many as needed leaves few rows to rank, and enough of every language.
    share = labelled.sparkSession.createDataFrame(
        [(r["lang"], 3 * TEXTS_PER_LANGUAGE / r["count"]) for r in sizes], "lang string, share double")
    draw = F.xxhash64("doc_id", "lang")
    drawn = (known.join(F.broadcast(share), "lang").withColumn("draw", draw)
             .where(F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20)))
    start = F.pmod("draw", F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1) + 1
    piece = F.substr("text", start.cast("int"), F.lit(PIECE_CHARS)).alias("piece")
    order = Window.partitionBy("lang").orderBy("draw", "piece")
    chosen = (drawn.select("lang", "draw", piece).withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE).orderBy("lang", "place"))
    pieces: dict[str, list[bytes]] = {r["lang"]: [] for r in sizes}
    for row in chosen.collect():
        pieces[row.lang].append(letters_only(row.piece))
    return {lang: b" ".join(found) for lang, found in pieces.items() if any(found)}


class Identifier:
    """Compares texts with the dictionary of each language."""

    def __init__(self, samples: dict[str, bytes]):
        import regex
        import zstandard
        self.letter = regex.compile(r"\p{L}")
        self.compressors = {}
        for lang, content in samples.items():
            # Fewer than eight bytes are no valid dictionary.
            content = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content)

    def sizes(self, text: str) -> dict[str, int]:
        data = letters_only(text)
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)] or [b""]
        return {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in self.compressors.items()}

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """Nearest language, a score that falls with every byte by which others come close, and the margin.

        The margin is the share by which the second best result is larger. Of
        languages with equal results, the one with more labelled texts is taken.
        """
        if not text or not self.compressors or not self.letter.search(text):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(text)
        nearest = min(sizes, key=sizes.get)
        best, *others = sorted(sizes.values())
        score = 1 / (1 + sum(0.5 ** min(other - best, 1000) for other in others))
        return nearest, score, (others[0] - best) / others[0] if others else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The language of every text, see ``IDENTIFIED_TYPE``.

    ``docs`` has ``doc_id, text``; other columns are ignored and repeated rows are
    answered each. ``lang`` is ``und`` where the margin is below ``least_margin``;
    ``nearest`` names the best language all the same. Texts that are null or have no
    letter are ``und`` in both, with score and margin 0; so are all without samples.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(samples)
        for batch in batches:
            found = [identifier.identify(text.as_py()) for text in batch.column(1)]
            nearest, score, margin = zip(*found) if found else ((), (), ())
            lang = [UNDETERMINED if m < least_margin else n for n, m in zip(nearest, margin)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(lang, pa.string()), pa.array(nearest, pa.string()),
                 pa.array(score, pa.float64()), pa.array(margin, pa.float64())],
                ["doc_id", "lang", "nearest", "score", "margin"])
    return docs.select("doc_id", "text").mapInArrow(identify, IDENTIFIED_TYPE)


def documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all ``documents``, learned from three quarters of them and measurable on the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    samples = language_samples(docs.where(~held_out))
    return identify_languages(docs, samples).select(
        "doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "margin",
        (F.col("lang") != UNDETERMINED).alias("accepted"))
