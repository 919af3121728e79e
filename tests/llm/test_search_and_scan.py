"""Neighbour search, secrets, languages, the web archive and the pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlab.llm import languages, neighbours, secrets, web_archive
from basketlab.session import new_run_dir
from tests.llm.rows import empty, odd_documents


def test_neighbours_reach_the_true_ones(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16))
    vectors[500:1200] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        true = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in mine)
        hits += len(set(true) & {r["vec_id"] for r in mine})
    assert hits / 300 >= 0.9 and {r["query_id"] for r in found} == set(range(0, 3000, 50))
    few = neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert {r["vec_id"] for r in few} == {1, 2}
    assert neighbours.nearest(table.where("vec_id >= 3000"), table).count() == 0


def test_neighbours_of_vectors_near_the_limits_of_doubles(spark):
    shapes = [[3.0, 1.0], [3.0, 1.1], [-1.0, 3.0]]
    rows = [(10 * i + k, [x * size for x in shape]) for i, size in enumerate([1e-300, 1e-170, 1.0, 1e170, 1e307]) for k, shape in enumerate(shapes)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 10 = 0")).where("rank <= 4").collect()
    assert len(found) == 20 and all(r["vec_id"] % 10 == 0 and r["score"] == pytest.approx(1) for r in found)


def test_secrets_are_found_and_hidden(spark):
    draw = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = ["".join(draw.choices(letters, k=40)) for _ in range(30)]  # made up for the test, no real credentials
    texts = [f"see {s} here" for s in made_up] + [
        'API_KEY: "abcdefghijkl1" and token=short', "AKIA" + "Z" * 14 + " AKIAZ", "0123456789abcdef0 0123", "version1version1version1version1 zzzz1111zzzz1111zzzz1111", None, "",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in secrets.secret_digests(secrets.find_secrets(documents)).collect()}
    assert sum(found[i]["spans"] == "random:4:44" for i in range(30)) >= 28
    assert found[30]["spans"] == "assign:0:23" and found[31]["spans"] == "access:0:18" and found[32]["spans"] == "hex:0:17"
    assert found[33]["spans"] == found[34]["spans"] == found[35]["spans"] == ""
    assert found[30]["base_sha256"] == hashlib.sha256(b"assign:0:23").hexdigest() and found[30]["n_assign"] == 1
    hidden = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents).collect()}
    assert hidden[31] == "[secret] AKIAZ" and hidden[34] is None and hidden[33] == texts[33]
    assert secrets.find_secrets(empty(documents)).count() == 0


#: Paths, slugs and identifiers as they stand in ordinary texts.
ORDINARY = """products/item/12345/details getUserAccountById2Async how-to-bake-bread-at-home MAX_CONNECTION_TIMEOUT HTTPServerRequestHandler20
Donaudampfschifffahrtsgesellschaft internationalization-guide-2024 src/main/java/com/example/App AbstractSingletonProxyFactoryBean
calculateMonthlyInterestRate2 user_profile_settings_v2 onclickHandlerForSubmitButton en/docs/web/javascript/reference
base64EncodedStringValue1 rindfleischetikettierung ------------------------ abcdefghijklmnopqrstuvwxyz versionversionversion1""".split()


def test_random_strings_are_told_from_ordinary_ones(spark):
    draw = random.Random(8)
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    made_up = ["".join(draw.choices(letters, k=size)) for letters in (digits, lower, lower + lower.upper(), lower + lower.upper() + digits, lower.upper() + digits)
               for size in (20, 27, 40, 64) for _ in range(15)]  # made up for the test, no real credentials
    texts = [f"see {x} here" for x in made_up + ORDINARY]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents).collect()}
    assert [x for x, text in zip(ORDINARY, texts[len(made_up):]) if text not in hidden.values()] == []
    assert sum(hidden[i] == "see [secret] here" for i in range(len(made_up))) >= 0.9 * len(made_up)
    for few in (["one " + made_up[70]], [f"only {ORDINARY[0]}"]):
        found = secrets.find_secrets(spark.createDataFrame(list(enumerate(few)), "doc_id long, text string")).first()
        assert len(found["random"]) == few[0].startswith("one")


def scan_for_base_spans(text):
    """The known forms, found by trying every place in turn."""
    word, value = "abcdefghijklmnopqrstuvwxyz", "+/_.=-0123456789"
    run = lambda at, allowed: next((i for i in range(at, len(text)) if text[i] not in allowed), len(text))
    skip = lambda at, allowed: at + (at < len(text) and text[at] in allowed)

    def assign(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].translate({c: c + 32 for c in range(65, 91)}) == name:
                end = run(skip(at + len(name), "\"'"), " ")
                if end < len(text) and text[end] in ":=":
                    begin = skip(run(end + 1, " "), "\"'")
                    end = run(begin, word + word.upper() + value)
                    if end > begin:
                        return end, end - begin >= 12
        return None

    def access(at):
        end = run(at + 4, word.upper() + "0123456789")
        return (end, end - at >= 18) if text[at : at + 4] == "AKIA" and end > at + 4 else None

    def hexadecimal(at):
        end = run(at, "0123456789abcdef")
        return (end, end - at >= 16) if end > at else None

    found = []
    for order, (kind, match) in enumerate([("assign", assign), ("access", access), ("hex", hexadecimal)]):
        at = 0
        while at < len(text):
            hit = match(at)
            if hit and hit[1]:
                found.append((at, order, hit[0], kind))
            at = hit[0] if hit else at + 1
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_known_forms_equal_a_scan_of_every_place():
    draw = random.Random(5)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", ":", "=", " ", "'", '"', "AKIA", "ABC123", "0123456789abcdef", "deadbeef", "x", "\n", "é", "a.b-c=d/e+f_", "longvalue1234"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(4000)]
    assert sum(len(secrets.base_spans(x)) for x in texts) > 3000
    for text in texts:
        assert secrets.base_spans(text) == scan_for_base_spans(text)


def test_languages_on_held_out_documents(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = languages.predict(documents.withColumn("held", languages.held_out()), languages.learn(documents.where(~languages.held_out())))
    scored = found.where("held and lang is not null")
    assert scored.where("lang = lang_pred").count() >= 0.97 * scored.count() > 100
    odd = {r["doc_id"]: r for r in languages.predict(odd_documents(spark), {"en": b"the and of", "fr": b"le la et"}).collect()}
    assert odd[0]["lang_pred"] == odd[3]["lang_pred"] == languages.UNKNOWN and odd[6]["lang_pred"] == "en" and not odd[0]["accepted"]
    assert languages.learn(empty(documents)) == {}
    numbers = spark.createDataFrame([(0, "½ ² Ⅷ 12 _"), (1, "\u00aa")], "doc_id long, text string")
    assert [r["lang_pred"] for r in languages.predict(numbers, {"en": b"the"}).orderBy("doc_id").collect()] == [languages.UNKNOWN, "en"]


def test_archive_returns_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 7)
    long = "<p>" + "same é\r\n\r\n page " * 20
    rows = [(i, f"http://h{i % 5}.example.org/p{i % 11}?q={i % 3}#top", f"<p>{i}</p>" * 30) for i in range(200)]
    rows += [(200 + i, "http://example.org/", long) for i in range(20)] + [(300, None, None), (301, "http://[bad", "short"), (302, "http://example.org/x", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archive = web_archive.write_archive(pages, new_run_dir(spark, "test"))
    read = {r["page_id"]: r for r in web_archive.read_captures(spark, archive, pages).collect()}
    assert len(read) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), read[page]
        revisit = html == long and page != 200
        assert (r["record_type"], r["refers_to"]) == (("revisit", 200) if revisit else ("response", None))
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert r["payload"] is None if revisit else bytes(r["payload"]) == data
    one = web_archive.read_captures(spark, archive, spark.createDataFrame([("http://example.org/",), ("http://nowhere.example/",)], "url string"))
    assert {r["page_id"] for r in one.collect()} == set(range(200, 220))


def test_archive_keeps_repeated_rows_and_pages_without_number(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 4)
    # Six copies of each page: every other one begins in the middle of an index block and goes on in the next.
    rows = [(i // 6, "http://example.org/", f"<p>{i // 6}</p>") for i in range(60)] + [(None, "http://example.org/", "none"), (None, None, "neither")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = web_archive.write_archive(pages, new_run_dir(spark, "test"))
    read = web_archive.read_captures(spark, archive, pages, exact=True).collect()
    assert Counter((r["page_id"], bytes(r["payload"]).decode()) for r in read) == Counter((page, html) for page, _, html in rows)
    every = web_archive.read_captures(spark, archive, spark.createDataFrame([("http://example.org/",)], "url string"))
    assert every.count() == 61


def test_pipeline_stages_keep_other_columns_and_bear_odd_tables(spark, odd_dir):
    import corpus_pipeline

    names = ["score", "accepted", "starts_", "shared_", "crowded_", "anchor", "kept", "component_id", "random", "spec"]
    text = "The ferry left the harbour before dawn and the gulls went with it as far as the old lighthouse on the point of "
    rows = [(i, text + x, "en", "made up", 5, *(f"{n} {i}" for n in names)) for i, x in enumerate(["stone", "sand that the sea had left behind in winter"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), "").count() == 0
        assert stage(spark, odd, "").columns == odd.columns and stage(spark, odd, "").count() > 0
        found = stage(spark, documents, "")
        assert found.columns == documents.columns
        found = {r["doc_id"]: r for r in found.collect()}
        assert 0 in found and all(r[n] == f"{n} {i}" for i, r in found.items() for n in names), name
        assert all(r["text"] == rows[i][1] for i, r in found.items())
    assert corpus_pipeline.pack_sequences(spark, documents.limit(0), "").count() == 0
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_pipeline_keeps_clean_documents(spark, mid_dir):
    import corpus_pipeline

    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, documents, mid_dir)
    assert kept.columns == documents.columns and kept.count() >= 0.98 * documents.where(F.length("text") > 0).count()
    packed = corpus_pipeline.run(spark, mid_dir)
    assert packed.select("doc_id").distinct().count() > 800
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
