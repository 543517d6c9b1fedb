"""Column expressions over the words of a text, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabriclens.llm.words import WHITE_SPACE


def word_array(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_shingles(df: DataFrame, text: Column, name: str, n: int = 5) -> DataFrame:
    """Add column ``name``: hashes of all runs of ``n`` words of ``text``.

    Fewer words count as one run, no words give no hash. The words are a column
    of their own first, since a lambda would otherwise split the text again for
    every word.
    """
    words = F.col("_words")

    def run(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, at + k) for k in range(1, n)])
    hashes = (F.when(F.size(words) >= n,
                     F.transform(F.slice(words, F.lit(1), F.size(words) - (n - 1)), run))
              .when(F.size(words) > 0, F.array(F.xxhash64(words, F.size(words))))
              .otherwise(F.array().cast("array<bigint>")))
    return df.withColumn("_words", word_array(text)).withColumn(name, hashes).drop("_words")
