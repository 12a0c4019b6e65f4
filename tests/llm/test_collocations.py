import re
from collections import Counter

import pytest

from ratingsmith.llm import collocations


def by_counting(rows, least, top):
    """The same phrases found by counting every one."""
    counts, totals, pieces = Counter(), Counter(), re.compile(r"[.,;:!?\x0a-\x0d]")
    for text, lang in rows:
        lang = lang or "und"
        for piece in pieces.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + m])) for m in range(1, 6) for i in range(len(words) - m + 1))
    kept = {(lang, p): n for (lang, p), n in counts.items() if len(p) > 1 and n >= least}
    inside = {(lang, p[i:j]) for (lang, p), n in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and kept[lang, p[i:j]] == n}
    found = []
    for (lang, p), a in kept.items():
        if (lang, p) in inside:
            continue
        n = totals[lang]
        cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.append((lang, " ".join(p), a, counts[lang, p[:k]], counts[lang, p[k:]], n, score))
    result = []
    for lang in totals:
        best = sorted((f for f in found if f[0] == lang), key=lambda f: (-f[6], -f[2], f[1].encode()))
        result += [(lang, place, *row[1:]) for place, row in enumerate(best[:top], 1)]
    return sorted(result)


@pytest.fixture
def texts():
    """Invented texts: repeated phrases, words next to every kind of border, control characters, a long one."""
    phrases = ["New  York\tCity", "new york", "a a a a a a a", "in the event of fire, in the event of rain", "x\x01 y x\x00 y",
               "x y", "Éa éa", "one.two three!four", "end", "", " \t ", None]
    rows = [(" ".join(filter(None, (phrases[(i * k) % len(phrases)] for k in range(1, 7)))), ["en", "fr", None][i % 3])
            for i in range(240)]
    return [*rows, ("new york " * 3_000, "en"), (None, "en"), ("end", "fr"), ("new", "fr")]


@pytest.mark.parametrize("least,top", [(1, 10_000), (20, 10_000), (20, 7)])
def test_equal_to_counting_every_phrase(spark, texts, least, top):
    docs = spark.createDataFrame([(i, text, lang, 1, 2) for i, (text, lang) in enumerate(texts)],
                                 "doc_id long, text string, lang string, n long, f long").repartition(5)
    got = collocations.collocations(docs, least, top).collect()
    assert sorted(map(tuple, got)) == by_counting(texts, least, top)


def test_small_groups_and_batches(spark, texts, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", 50)
    monkeypatch.setattr(collocations, "SLICES_TOGETHER", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        docs = spark.createDataFrame(texts, "text string, lang string")
        got = collocations.collocations(docs, 20).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == by_counting(texts, 20, 2_000)


def test_no_documents(no_docs):
    assert collocations.collocations(no_docs).collect() == []


def test_table_equals_counting(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    got = collocations.language_collocations(spark, sf001).collect()
    assert got and sorted(map(tuple, got)) == by_counting([tuple(row) for row in docs.collect()], 100, 2_000)
