"""Language identification and the alignment of two tokenizers."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from collections import Counter

import pytest

from fabriclens.llm import language, token_alignment
from fabriclens.llm.packing import tokenizer_path
from support import data_dir

PIECES = "piece_bpe_32k.model"


def test_held_out_texts_are_identified(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang", "n_chars")
    found = language.documents_by_language(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    long = [r for r in found if r.lang and r.n_chars and r.n_chars >= 200]
    assert len(long) > 100
    assert sum(r.lang_pred == r.lang for r in long) >= 0.99 * len(long)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_have_a_language_or_none(spark):
    samples = {"aa": b"kala mala tuli pala sana " * 40, "bb": b"trink strumpf schnell schrank " * 40}
    rows = [(1, "Kala tuli, mala sana!"), (2, None), (3, ""), (4, "123 %% \n"), (5, "schrank strumpf " * 50_000),
            (5, "Trink schnell, Strumpf und Schrank! Schnell, schnell."), (None, "kala"), (7, "qx")]
    docs = spark.createDataFrame([(*r, "zz") for r in rows], "doc_id bigint, text string, lang string")
    found = [tuple(r) for r in language.identify_languages(docs, samples).collect()]
    assert [f[2] for f in found] == ["aa", "und", "und", "und", "bb", "bb", "aa", found[-1][2]]
    assert found[1][1:] == ("und", "und", 0.0, 0.0) and found[7][1] == "und"
    assert {f[2] for f in (tuple(r) for r in language.identify_languages(docs, {}).collect())} == {"und"}
    assert language.language_samples(docs.where("false")) == {}
    assert language.identify_languages(docs.where("false"), samples).isEmpty()


def test_samples_are_bounded_and_cover_every_language(spark):
    rows = [(i, f"word{i} text " * 400, "many") for i in range(500)] + [(900, "lone text", "few"), (901, "12", "none"), (902, "a", None)]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert list(samples) == ["many", "few"] and samples["few"] == b"lone text"
    assert 60 * 1000 < len(samples["many"]) <= language.TEXTS_PER_LANGUAGE * (language.PIECE_CHARS + 1)


def plain_alignment(tool: token_alignment.Aligner, text: str | None):
    """Counts, checksum and links from the byte ranges of all tokens, without windows."""
    from tokenizers import Tokenizer
    nothing = (0, 0, 0, 0, "", {})
    if not text:
        return nothing
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, tool.pieces.encode(text)
    data = [[side.data[i] for i in side_ids] for side, side_ids in zip((tool.a, tool.b), ids)]
    if any(b"".join(d) != (" " + text).encode() for d in data):
        return nothing
    ranges = []
    for side in data:
        ends = [sum(map(len, side[:k + 1])) for k in range(len(side))]
        ranges.append(list(zip([0, *ends], ends)))
    groups, start = [], 0
    for end in sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}):
        groups.append("|".join(",".join(str(i) for i, r in zip(*side) if start <= r[0] < end) for side in zip(ids, ranges)))
        start = end
    links = Counter((i, k) for i, r in zip(ids[0], ranges[0]) for k, q in zip(ids[1], ranges[1]) if r[0] < q[1] and q[0] < r[1])
    return (len(ids[0]), len(ids[1]), len(groups), sum(links.values()), hashlib.sha256(";".join(groups).encode()).hexdigest(), links)


@pytest.fixture(scope="module")
def tool():
    return token_alignment.aligner(tokenizer_path(), tokenizer_path(PIECES))


def texts() -> list[str | None]:
    rng = random.Random(4)
    alphabet = "abe é日 \n\t.,'s<0x>▁🙂\xa0　123"
    # Made-up texts that imitate special tokens and byte pieces, and random ones.
    odd = [None, "", " ", "<|endoftext|> a <s></s>", "a▁b", "  two   sp ", "\n\nx", "<0x41>", "x\x00y", "日本語 text ﬁ 👍🏽"]
    return odd + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(150)]


def test_windows_align_like_whole_texts(tool):
    for text in texts():
        *numbers, links, times = tool.document(text)
        found = {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(n) for p, n in zip(links, times)}
        assert (*numbers, found) == plain_alignment(tool, text), repr(text)


def test_unseen_words_take_no_steps_of_their_own(tool):
    rng, calls = random.Random(8), Counter()
    text = " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(2000))
    sys.setprofile(lambda frame, event, _: calls.update([event]))
    try:
        tool.document(text)
    finally:
        sys.setprofile(None)
    assert calls["call"] < 200


@pytest.mark.parametrize("most_broadcast", [0, 10**6])
def test_links_are_counted_over_all_documents(spark, tool, most_broadcast):
    rows = [(i, text) for i, text in enumerate(texts()[:60])] + [(3, "again and again"), (3, "again and again"), (None, "x")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, n_a int").repartition(3)
    plain = [(i, plain_alignment(tool, text)) for i, text in rows]
    counts = Counter(link for _, p in plain for link in p[5])
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    expected = [(i, *p[:5], sum(n for link, n in p[5].items() if counts[link] == most[link[0]]),
                 sum(n * counts[link] for link, n in p[5].items())) for i, p in plain]
    aligned = token_alignment.align_documents(docs, tokenizer_path(), tokenizer_path(PIECES))
    found = token_alignment.with_link_counts(aligned, most_broadcast).drop("links")
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, expected))


def test_no_documents_to_align(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = token_alignment.align_documents(none, tokenizer_path(), tokenizer_path(PIECES))
    assert token_alignment.with_link_counts(aligned).isEmpty()
