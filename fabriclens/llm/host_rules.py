"""Quality rules judged per document and per host.

Every document gets a few counts and two rules of its own. Rule failures are
then added up by host. A host with few documents says little about itself, so
its failure rate is shrunk towards what is usual: a beta distribution fitted to
the rates of all hosts serves as prior, and the host's posterior mean counts.
Documents of hosts that mostly fail a rule go, even if they pass themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fabriclens.llm.staging import staged
from fabriclens.llm.text_columns import word_array
from fabriclens.llm.words import WHITE_SPACE

SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Rules whose failures are counted by host. A host is rejected when its shrunk
#: rate of any of them is over ``MAX_HOST_RATE``.
HOST_RULES = {
    "short": "n_words < 50",
    "repetitive": "2 * n_repeat_words > n_words",
    "symbols": "5 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
}
MAX_HOST_RATE = 0.6


def _run_keys(words: Column, n: Column) -> tuple[Column, Column]:
    """A sorted array with one long per run of three words, and the room for a position in it.

    A key has the run's hash in its high bits and the run's position in the low
    ones, so repeated runs are neighbours. Up to 2**20 words leave 44 bits or
    more to the hash.
    """
    room = F.expr("shiftleft(1L, 64 - cast(64 - ceil(log2(n_words + 1)) as int))")
    keys = F.sort_array(F.transform(
        F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
        .bitwiseAND(-room).bitwiseOR(i.cast("long"))))
    return keys, room


def document_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``.

    A null text counts as one without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    blank = F.lit(WHITE_SPACE)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, blank) != "")
    counted = (docs.withColumn("_words", word_array(F.col("text")))
               .withColumns({
                   "n_words": F.size("_words").cast("long"),
                   "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                   "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
                   "_lines": lines}))
    keys, room = _run_keys(F.col("_words"), F.col("n_words").cast("int"))
    counted = counted.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_room": room, "_keys": keys})

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).bitwiseAND(-F.col("_room")) == 0, F.lit(False))
    counted = counted.withColumn("_at", F.sort_array(F.transform(
        F.filter("_keys", lambda k, i: same(k, F.get("_keys", i + 1)) | same(k, F.get("_keys", i - 1))),
        lambda k: k.bitwiseAND(F.col("_room") - 1))))
    counted = counted.withColumn("n_repeat_words", F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(3).cast("long"),
                                                F.coalesce(F.get("_at", i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, k: total + k))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumn("base_failed", failed)
            .drop("_words", "_lines", "_room", "_keys", "_at"))


def host_verdicts(counted: DataFrame, host: str = "source") -> DataFrame:
    """``host, n_docs, host_rejected`` and a shrunk failure rate ``rate_<rule>`` for each rule.

    The prior's mean is the mean of the hosts' rates. Its weight follows from
    their spread beyond what chance explains; rates that don't differ beyond
    chance give a prior so heavy that all hosts count as usual. Rows without a
    host form one host.
    """
    tallies = counted.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        *[F.sum(F.expr(rule).cast("long")).alias(f"bad_{name}") for name, rule in HOST_RULES.items()])
    moments = tallies.agg(
        F.avg(1 / F.col("n_docs")).alias("noise"),
        *[f(F.col(f"bad_{name}") / F.col("n_docs")).alias(f"{kind}_{name}")
          for name in HOST_RULES for kind, f in (("mean", F.avg), ("spread", F.var_pop))]).first()
    rates = {}
    for name in HOST_RULES:
        mean, spread, noise = moments[f"mean_{name}"] or 0.0, moments[f"spread_{name}"] or 0.0, moments["noise"] or 0.0
        full = mean * (1 - mean)
        own = max(spread - full * noise, full * 1e-4, 1e-9)
        weight = max(full / own - 1, 1.0)
        rates[f"rate_{name}"] = (F.col(f"bad_{name}") + mean * weight) / (F.col("n_docs") + weight)
    judged = tallies.withColumns(rates)
    return judged.select("host", "n_docs", *rates,
                         (F.greatest(*[F.col(r) for r in rates]) > MAX_HOST_RATE).alias("host_rejected"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``host_rejected`` and ``kept``, one row per row of ``docs``.

    Needs columns ``doc_id, text`` and the host column; others are ignored.
    Repeated rows are judged alike. An empty table gives an empty result.
    """
    counted = staged(document_counts(docs.select("doc_id", "text", F.col(host).alias("source"))).drop("text"),
                     "document-counts")
    verdicts = host_verdicts(counted).select("host", "host_rejected")
    return (counted.withColumn("host", F.coalesce("source", F.lit("")))
            .join(verdicts, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host_rejected"))


def keep_passing(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_documents` keeps."""
    counted = staged(document_counts(docs.select(F.struct("*").alias("row"), "text", F.col(host).alias("source")))
                     .drop("text"), "document-counts")
    rejected = staged(host_verdicts(counted).where("host_rejected").select("host"), "rejected-hosts")
    return (counted.where(~F.col("base_failed")).withColumn("host", F.coalesce("source", F.lit("")))
            .join(rejected, "host", "left_anti").select("row.*"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every row of ``documents`` by its own counts and by its host's record."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
