"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from basketlab.llm.phrases import collocations

SCHEMA = "doc_id long, lang string, text string, chunk string, f long"


def plain_collocations(rows, top, min_count):
    """Count every phrase of every piece, then score and filter them one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, seen in counts.items():
        phrases = {p: f for p, f in seen.items() if len(p) > 1 and f >= min_count}
        longer = Counter()
        for p, f in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], f)
        scored = []
        for p, a in phrases.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def invented_texts(seed):
    """Made-up texts of few words, with repeated passages, odd white space and punctuation."""
    draw = random.Random(seed)
    vocabulary = ["a", "B", "en", "fr", "éa", "x-y", "***", "ff", "g", "h"]  # two words are names of languages too
    passage = " ".join(draw.choices(vocabulary, k=150))
    rows = []
    for _ in range(150):
        text = "".join(w + draw.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "!"]) for w in draw.choices(vocabulary, weights=range(10, 0, -1), k=draw.randrange(60)))
        rows.append((draw.choice(["en", "fr", None]), text + passage * draw.randrange(2)))
    return rows + [("en", None), ("fr", ""), ("de", " .,\n"), ("en", "a " * 3000), (None, "g h " * 40)]


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_equal_a_plain_count(spark, seed):
    rows = invented_texts(seed)
    table = spark.createDataFrame([(None, lang, text, "other", 7) for lang, text in rows], SCHEMA)
    found = sorted(tuple(r) for r in collocations(table.repartition(5), top=40, min_count=6).collect())
    expected = plain_collocations(rows, 40, 6)
    assert len(expected) > 60
    assert found == expected


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
