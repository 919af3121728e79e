"""Duplicate removal and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from basketlab.llm import fingerprints, near_duplicates, repeated_passages
from basketlab.llm.suffix_automaton import SuffixAutomaton
from tests.llm.rows import ODD_TEXTS, PASSAGE, empty, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def varied_documents(spark):
    """Made-up copies of one text with a growing number of changed words, and unrelated texts."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(draw.randrange(14)):
            words[draw.randrange(120)] = f"new{draw.randrange(10**6)}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, " ".join(f"w{draw.randrange(500)}" for _ in range(80))) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_documents(spark).select("doc_id", "text")).repartition(4)


def near_duplicates_by_all_pairs(documents):
    """The expected rows for two-word shingles, as a set."""
    sets, parent = {}, {}
    for doc, text in documents.collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
        parent[doc] = doc

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {(d, len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_near_duplicates_equal_all_pairs(spark):
    documents = varied_documents(spark)
    found = near_duplicates.find_near_duplicates(documents, size=2).collect()
    assert {tuple(r) for r in found} == near_duplicates_by_all_pairs(documents)
    assert near_duplicates.find_near_duplicates(empty(documents)).count() == 0


def test_near_duplicates_of_a_large_family_meet_in_small_groups(spark, monkeypatch):
    """Made-up copies of one text, many of them too far from most others to be linked at once."""
    draw, rows = random.Random(3), []
    for i in range(400):
        words = [f"w{n}" for n in range(201)]
        for at in draw.sample(range(1, 200, 2), draw.randrange(15)):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    apply = PandasCogroupedOps.applyInArrow

    def apply_to_small_groups(self, compare, schema):
        def checked(left, right):
            assert max(left.num_rows, right.num_rows) <= 64
            return compare(left, right)

        return apply(self, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_to_small_groups)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 32)
    found = near_duplicates.find_near_duplicates(documents, size=2).collect()
    assert {tuple(r) for r in found} == near_duplicates_by_all_pairs(documents)


@pytest.mark.parametrize("shard_runs", [20_000, 3])
def test_repeated_passages_equal_a_table_of_windows(spark, monkeypatch, shard_runs):
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", shard_runs)
    documents, first = varied_documents(spark), {}
    texts = {doc: WORD.findall(text or "") for doc, text in documents.collect()}
    windows = {doc: [tuple(w[i : i + 13]) for i in range(len(w) - 12)] for doc, w in texts.items()}
    for doc, found in windows.items():
        for window in found:
            first[window] = min(doc, first.get(window, doc))
    want = set()
    for doc, words in texts.items():
        gone = {i + j for i, window in enumerate(windows[doc]) if first[window] < doc for j in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.add((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in repeated_passages.repeat_digests(documents, 13).collect()} == want


def test_removing_passages_leaves_other_texts_alone(spark):
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeats(odd_documents(spark)).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[16]["text"] == "second start other end here" and PASSAGE in rows[15]["text"]
    assert all(rows[i]["text"] == text and rows[i]["score"] == i for i, text in enumerate(ODD_TEXTS) if i != 16)
    assert repeated_passages.remove_repeats(empty(odd_documents(spark))).count() == 0


def test_suffix_automaton_knows_the_first_reference():
    draw = random.Random(1)
    for _ in range(50):
        references = {n: draw.choices("abc", k=draw.randrange(1, 15)) for n in range(4)}
        automaton = SuffixAutomaton()
        for n in draw.sample(range(4), 4):
            automaton.add(references[n], n)
        text = draw.choices("abc", k=12)
        holds = lambda n, run: any(references[n][i : i + 3] == run for i in range(len(references[n]) - 2))
        want = [next((n for n in range(4) if holds(n, text[i : i + 3])), None) for i in range(10)]
        assert automaton.first_references(text, 3) == want


@pytest.mark.parametrize("range_bytes", [fingerprints.RANGE_BYTES, 500])
def test_fingerprints_estimate_their_sets(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", range_bytes)
    documents = varied_documents(spark)
    texts = {doc: text or "" for doc, text in documents.collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    rows = fingerprints.compare_with_edits(documents).collect()
    assert len(rows) == len(texts)
    by_text = {}
    for r in rows:
        text, other = texts[r["doc_id"]], texts[after[r["doc_id"]]]
        edited = text[: len(text) - len(text) // 2] + other[: len(text) // 2]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        shingles = lambda t: {tuple(w[i : i + 5]) for w in [WORD.findall(t)] for i in range(max(1, len(w) - 4)) if w}
        for name, b in (("near_edited", edited), ("near_next", other)):
            both = shingles(text) | shingles(b)
            assert r[name] == pytest.approx(len(shingles(text) & shingles(b)) / len(both) if both else 1.0, abs=0.12)
        assert r["n_shingles"] == pytest.approx(len(shingles(text)), rel=0.35)


def test_fingerprints_merge():
    import pyarrow as pa

    words = [f"w{i}" for i in range(900)]
    a, b, both = fingerprints.sketch(pa.array([" ".join(words[:600]), " ".join(words[596:]), " ".join(words)]))
    assert fingerprints.merge(a, b).tolist() == both.tolist() == fingerprints.from_string(fingerprints.to_string(both)).tolist()
    assert fingerprints.containment(a, both) > 0.9
