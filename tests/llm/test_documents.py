"""Operators over documents against plain Python versions of what they promise."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fabriclens.llm import (decontaminate, host_rules, neighbour_quality, packing, repeated_passages,
                            similar_sets, staging, subword_model)

LAST = 2**63 - 1


def rows_of(documents):
    return [(LAST if r.doc_id is None else r.doc_id, r.text or "") for r in documents.collect()]


def shingles(text):
    w = text.encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def ordered(rows):
    return sorted(tuple(LAST if v is None else v for v in r) for r in rows)


def test_python_gets_long_texts_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])
    texts = spark.range(0, 120, 1, 1).select(F.expr("repeat('some words ', 10000)").alias("text"))
    sizes = [r.n for r in staging.staged(texts.mapInArrow(measure, "n bigint"), "sizes").collect()]
    assert sum(sizes) >= 120 * 110_000 and max(sizes) <= staging.BATCH_BYTES + 2 * 110_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_shingle_counts_cover_all_texts(documents):
    sets = documents.where("text is not null").select("text")
    expected = np.zeros(similar_sets.COUNTERS, np.int64)
    for found in similar_sets.shingle_sets(pa.array([r.text for r in sets.collect()])):
        np.add.at(expected, (found % np.uint64(similar_sets.COUNTERS)).astype(np.int64), 1)
    assert (similar_sets.shingle_counts(sets) == expected).all()


def test_similar_documents_are_grouped_as_by_comparing_all(documents):
    rows = rows_of(documents)
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group[top(i)] = top(j)
    least = defaultdict(lambda: LAST)
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least[top(i)], doc_id)
    expected = sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))
    found = similar_sets.group_similar(documents).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(found) == expected


def test_pages_of_one_template_link_only_above_the_threshold(spark):
    rows = [(i, " ".join([f"menu{k}" for k in range(200)] + [f"own{i}x{k}" for k in range(15 + 2 * (i % 20))]))
            for i in range(120)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    least = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[a]] == least[a] for a in least):
            break
    found = similar_sets.group_similar(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert ordered(found.select("doc_id", "component_id").collect()) == sorted(enumerate(least))
    assert 1 < len(set(least)) < len(rows)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(400):
        size = int(rng.integers(1, 400))
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        drop, more = rng.integers(0, len(a) // 5 + 1), rng.integers(0, len(a) // 4 + 1)
        b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**63, more).astype(np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            assert set(similar_sets.signatures(a)) & set(similar_sets.signatures(b))


def without_repeats(rows):
    """Each id with its words, how many of them an earlier text repeats, and what is left."""
    first = {}
    for i, w in rows:
        for k in range(len(w) - 49):
            first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    expected = []
    for i, w in rows:
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for p in range(k, k + 50)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(expected)


@pytest.mark.parametrize("crowd", [1, repeated_passages.CROWD])
def test_repeated_windows_are_cut(documents, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    found = repeated_passages.remove_repeats(documents).select("others.doc_id", "n_words", "n_removed", "kept")
    assert ordered(found.collect()) == without_repeats([(i, t.encode().split()) for i, t in rows_of(documents)])
    assert repeated_passages.cut_repeats(documents).columns == documents.columns


@pytest.mark.parametrize("crowd", [1, repeated_passages.CROWD])
def test_a_phrase_said_over_and_over_is_cut_everywhere(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rows = [(i, " ".join([f"own{i}"] * (i % 3) + ["very", "good"] * (20 + 9 * i) + [f"end{i}", "very"] + ["good", "very"] * 30))
            for i in range(12)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert (ordered(found.select("others.doc_id", "n_words", "n_removed", "kept").collect())
            == without_repeats([(i, t.encode().split()) for i, t in rows]))


def test_counts_and_rules_of_documents(documents):
    expected = []
    for i, text in rows_of(documents):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = Counter(runs)
        repeated = len({p for k, run in enumerate(runs) if seen[run] > 1 for p in range(k, k + 3)})
        expected.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), repeated, len(w) < 50 or 2 * repeated > len(w)))
    found = host_rules.judge_documents(documents)
    assert ordered(r[:7] for r in found.collect()) == sorted(expected)
    assert host_rules.keep_passing(documents).columns == documents.columns


def test_hosts_that_mostly_fail_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(k, good if k % 10 else "short", "fine") for k in range(300)]
    rows += [(1000 + k, "short" if k % 10 else good, "bad") for k in range(300)] + [(5000, good, None)]
    kept = {r.doc_id for r in host_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).where("kept").collect()}
    assert kept == {k for k in range(300) if k % 10} | {5000}


def test_benchmark_items_are_found_in_long_documents(spark, documents):
    texts = dict(rows_of(documents))
    words = texts[206].split()
    items = [(1, " ".join(words[900:940])), (2, " ".join(words[50:90] + ["x"] * 3)), (3, "One two"), (4, None),
             (5, " ".join(words[10:25] + ["y"] * 15))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = sorted({(LAST if i == LAST else i, k) for i, t in rows_of(documents) for k, item in items
                       if (s := shingles(item or "")) and 100 * len(s & shingles(t)) >= 80 * len(s)})
    assert ordered(decontaminate.find_items(documents, benchmark).select("doc_id", "item_id").collect()) == expected
    assert {(206, 1), (206, 2), (203, 3)} <= set(expected)
    assert decontaminate.drop_leaked(documents, benchmark).where("doc_id in (203, 206)").isEmpty()


def test_items_need_four_fifths_of_their_shingles(spark):
    item = [f"w{k}" for k in range(54)]
    texts = {1: item[:44], 2: item[:43], 3: item[:44] + item[:44], 4: ["x"] + item, None: item}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()] * 2, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (None, " ".join(item[:20])), (9, None)],
                                      "item_id bigint, text string")
    found = decontaminate.find_items(docs, benchmark).select("doc_id", "item_id", "n_shingles", "n_shared").collect()
    expected = [(i, 7, 50, n) for i, n in ((1, 40), (3, 40), (4, 50), (None, 50))] + [(i, None, 16, 16) for i in texts]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_short_benchmark_items_are_found_inside_documents(spark, documents):
    words = dict(rows_of(documents))[206].split()
    items = [(n, " ".join(words[9000:9000 + n]).upper()) for n in range(1, 5)] + [(5, "never there"), (6, "two")]
    expected = sorted({(i, k) for i, t in rows_of(documents) for k, item in items
                       if f" {item.lower()} " in f" {' '.join(t.lower().split())} "})
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert ordered(decontaminate.find_items(documents, benchmark).select("doc_id", "item_id").collect()) == expected
    assert {(206, 1), (206, 4), (203, 6)} <= set(expected)


def test_packing_keeps_every_token_once(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    pieces = packing.pack_documents(documents, packing.tokenizer_path()).collect()
    expected = Counter()
    for i, text in rows_of(documents):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        expected.update((i, at, zlib.crc32(np.array(ids[at:at + 1024], "<u4").tobytes()), len(ids))
                        for at in range(0, len(ids), 1024))
    assert Counter((LAST if p.doc_id is None else p.doc_id, p.start, zlib.crc32(p.ids), p.doc_tokens)
                   for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 1024


@pytest.mark.parametrize("text", ["a\n\nb  c\t d", "  x", "\x1ca b", "é  é", " \n", "<|endoftext|> hi", "a  <|endoftext|>\n b", "x\u0085y  \u0085 z"])
def test_runs_give_the_ids_of_the_whole_text(text):
    from tokenizers import Tokenizer
    runs = packing.run_tokenizer(packing.tokenizer_path())
    whole = Tokenizer.from_file(packing.tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(runs.ids(text), "<u4").tolist() == whole


def test_runs_of_mixed_characters_give_the_ids_of_the_whole_text():
    runs, rng = packing.RunTokenizer(packing.tokenizer_path()), random.Random(3)
    alphabet = "abstmdrevl'_\t\n,.-_019\x00\x1c\x85\xa0éß×ªº²ʰˁ˂\u0301—’Жж中一٣Ⅷ\u3000😀"
    for text in ("".join(rng.choices(alphabet, k=rng.randint(1, 14))) for _ in range(5000)):
        whole = runs.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(runs.ids(text), "<u4").tolist() == whole, repr(text)


def test_a_word_is_encoded_once_whatever_mark_follows():
    runs = packing.RunTokenizer(packing.tokenizer_path())
    runs.ids(" élan, élan. élan! élan's élan")
    assert set(runs.known) == {" élan", ",", ".", "!", "'s"}


def test_word_and_subword_scores(documents):
    path = packing.tokenizer_path("piece_bpe_32k.model")
    counts = Counter()
    for i, text in rows_of(documents):
        if i % 2:
            counts.update(text.encode().lower().split() + [b""])
    total, distinct = sum(counts.values()), len(counts)
    learned = F.coalesce("doc_id", F.lit(LAST)) % 2 == 1
    for frequent in (10, 10_000):
        found = subword_model.score_texts(documents, learned, path, frequent).collect()
        assert len(found) == documents.count()
        assert all(r.score < 0 for r in found)
        by_id = {r.doc_id: r for r in found if r.doc_id not in (3, 5, None)}
        for i, text in rows_of(documents):
            if i in by_id:
                w = text.encode().lower().split() + [b""]
                r = by_id[i]
                assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
                assert r.base_score == pytest.approx(
                    sum(np.log10((counts[x] + 1) / (total + distinct + 1)) for x in w), abs=1e-6 * len(w))


def test_lattice_sums_all_segmentations():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "ba": 5}
    p = [0.1, 0.2, 0.2, 0.1, 0.3, 0.1]

    def total(word):
        return 1.0 if not word else sum(p[k] * total(word[len(s):]) for s, k in pieces.items() if word.startswith(s))
    lattice = subword_model.Lattice(pieces, np.log(p))
    for word in ("a", "ab", "aba", "abba", "b", "babab"):
        assert np.exp(lattice.log_probability(word.encode())) == pytest.approx(total("▁" + word))


def test_texts_score_as_the_sum_over_all_segmentations(spark):
    path = packing.tokenizer_path("piece_bpe_32k.model")
    texts = ["the cat sat on the mat", "a cat and the hat", "new words here", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    learned = F.col("doc_id") < 2
    p = np.exp(subword_model.fit_pieces(subword_model.count_words(docs, learned), path))
    pieces, _ = subword_model.vocabulary(path)

    def total(word):
        return sum(p[pieces[word[:k]]] * (total(word[k:]) if k < len(word) else 1)
                   for k in range(1, len(word) + 1) if word[:k] in pieces)
    # The two texts learned from have 11 words and two ends.
    end = (2 + 1) / (13 + 2)
    for row in subword_model.score_texts(docs, learned, path).collect():
        words = (texts[row.doc_id] or "").split()
        expected = sum(np.log10((1 - end) * total("▁" + word)) for word in words) + np.log10(end)
        assert row.score == pytest.approx(expected, rel=1e-6)


def test_votes_come_from_the_nearest_texts():
    rng = np.random.default_rng(3)
    unit = lambda n: (lambda v: v / np.linalg.norm(v, axis=1, keepdims=True))(rng.normal(size=(n, 8)))
    vectors, labelled, labels = unit(50), unit(200), rng.integers(0, 2, 200).astype(float)
    expected = []
    for vector in vectors:
        near = sorted(((float(vector @ other), label) for other, label in zip(labelled, labels)), reverse=True)[:7]
        weights = [max(cosine, 1e-6) ** 8 for cosine, _ in near]
        expected.append(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights))
    assert neighbour_quality.vote(vectors, labelled, labels, 7) == pytest.approx(expected)


def test_quality_votes_tell_held_out_junk_from_prose(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeiourstln"), rng.integers(2, 8)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(5))
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(40))
    texts = [(i, prose() if i % 3 else junk()) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (900, None)],
                                   "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in neighbour_quality.score_quality(docs, labels, F.col("doc_id") < 200).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert [i for i in range(200, 300) if (scores[i] >= 0.3) != (i % 3 > 0)] == []


def test_quality_votes_tell_junk_that_differs_in_its_words_alone(spark):
    # Made-up keyword spam with the letters, word lengths, case and punctuation of the made-up prose.
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeiourstln"), 3 + k % 5)) for k in range(1200)]
    text = lambda own: ". ".join(" ".join(rng.choice(own, 9)).capitalize() for _ in range(8)) + "."
    rows = [(i, text(words[:600] if i % 3 else words[600:]), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scores = {r.doc_id: r.score for r in neighbour_quality.score_quality(docs, docs, F.col("doc_id") < 450).collect()}
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(450, 600)]
    assert np.mean(right) > 0.95


def test_empty_tables(spark, documents):
    none = documents.where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert similar_sets.group_similar(none).isEmpty()
    assert repeated_passages.remove_repeats(none).isEmpty()
    assert host_rules.judge_documents(none).isEmpty()
    assert decontaminate.find_items(documents, benchmark).isEmpty()
    assert packing.pack_documents(none, packing.tokenizer_path()).isEmpty()
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert neighbour_quality.score_quality(none, labels, F.lit(True)).isEmpty()
    assert subword_model.score_texts(none, F.lit(True), packing.tokenizer_path("piece_bpe_32k.model")).isEmpty()
