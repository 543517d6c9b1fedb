"""Formatting conversations of typed parts as training text with a loss mask.

A turn is a role and a list of parts: text, image, audio or document. Each part
is visited once, by kind: text is written out, everything else leaves a
placeholder in its place, and the attachment is recorded with the number of
tokens that the placeholder stands for once a model expands it.

Control strings start with ``<|``. Texts can hold such strings too, so a
backslash is put after every ``<`` that is followed by ``|``, by a backslash or
by the end of the part. Removing it restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of
#: audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make ``text`` free of control strings; :func:`unescape` restores it."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`, also on a concatenation of escaped texts."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A turn's parts when the turn is plain text. Null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units"))).cast(PARTS_TYPE)


def _visit(part: Column) -> tuple[Column, Column]:
    """What a part leaves in the text, and the tokens it expands to (null for text).

    Parts of an unknown kind leave a placeholder without tokens.
    """
    shown = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    tokens = F.when(part["kind"] == "text", F.lit(None).cast("bigint"))
    for kind, each in TOKENS_PER_UNIT.items():
        shown = shown.when(part["kind"] == kind, F.lit(f"<|{kind}|>"))
        tokens = tokens.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * each)
    return shown.otherwise(F.lit("<|attachment|>")), tokens.otherwise(F.lit(0))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its formatted text, loss mask and attachments.

    ``turns`` has ``conv_id, turn, role, parts`` (see ``PARTS_TYPE``); other
    columns are ignored. Turns are ordered by ``turn``, equal ones by role and
    parts; repeated rows are kept. A null role is empty, null or no parts make
    an empty turn. Rows with a null ``conv_id`` form one conversation.

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and
    length in characters of each text that the assistant said, in order) and
    ``attachments`` (place in the text, kind, reference and tokens, in order).
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    blank = text_part(F.lit(""))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.when(F.size("parts") > 0, F.col("parts")).otherwise(blank).alias("parts"))
            .withColumn("n", F.row_number().over(in_order))
            .select("conv_id", "n", "role", F.size("parts").alias("n_parts"),
                    F.posexplode("parts").alias("at", "part")))
    shown, tokens = _visit(F.col("part"))
    header = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)),
                      F.lit("\n"))
    rows = rows.select(
        "conv_id", "n", "at", "role", F.col("part.kind").alias("kind"), F.col("part.ref").alias("ref"),
        tokens.alias("tokens"), F.when(F.col("at") == 0, header).otherwise("").alias("before"),
        shown.alias("shown"),
        F.when(F.col("at") == F.col("n_parts") - 1, F.lit(TURN_END)).otherwise("").alias("after"))
    so_far = Window.partitionBy("conv_id").orderBy("n", "at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.sum(F.length("before") + F.length("shown") + F.length("after")).over(so_far)
                           - F.length("shown") - F.length("after"))
    gathered = rows.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct(
            "start", "n", "at", F.concat("before", "shown", "after").alias("piece"),
            F.length("shown").cast("long").alias("length"), "role", "kind", "ref", "tokens"))).alias("pieces"))
    learned = F.filter("pieces", lambda p: (p["role"] == LEARNED_ROLE) & (p["kind"] == "text"))
    attached = F.filter("pieces", lambda p: p["tokens"].isNotNull())
    return gathered.select(
        "conv_id", "n_turns", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(learned, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
        .alias("loss_spans"),
        F.transform(attached, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"),
                                                 p["ref"].alias("ref"), p["tokens"].alias("tokens")))
        .alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``; placeholders stay."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b, i: i > 0)

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2,
                        F.length(block) - F.length(role) - 1 - len(TURN_END))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(body).alias("text"))
    return F.transform(blocks, turn)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when read back: turns and learned text as digests.

    Takes the result of :func:`format_conversations`. Returns ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    turns = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(said, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
