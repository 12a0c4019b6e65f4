import hashlib
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingsmith.llm import decontamination, licenses, quality, toxicity, warc
from ratingsmith.llm.scoring import drawn_hashes
from ratingsmith.session import fresh_path
from tests.llm.conftest import sentence


def labelled(spark, bad_word):
    """Invented labelled texts; `bad_word` marks those with label 1."""
    rows = []
    for i in range(600):
        words = sentence(i, 40).split()
        if i % 4 == 0:
            words[::8] = [bad_word] * len(words[::8])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame([*rows, (600, None, 1), (601, "x", None)], "doc_id long, text string, label int")


def accuracy(scored):
    rows = [row for row in scored.collect() if row.doc_id < 600]
    return np.mean([(row.score >= 0.5) == (row.doc_id % 4 == 0) for row in rows])


def test_quality_learns_and_scores_every_text(spark, odd_docs, no_docs):
    docs = labelled(spark, "wonderful")
    weights = quality.train(docs.filter("doc_id % 2 = 0 OR label IS NULL OR doc_id % 5 = 0"))
    assert accuracy(quality.score_quality(docs.filter("doc_id % 2 = 1 OR doc_id % 4 = 0"), weights, ["doc_id"])) > 0.95
    scores = [row.score for row in quality.score_quality(odd_docs, weights, ["doc_id"]).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert not quality.train(docs.limit(0)).any()
    assert quality.score_quality(no_docs, weights, ["doc_id"]).count() == 0


def test_toxicity_learns_words_and_openings(spark, odd_docs):
    docs = labelled(spark, "zzzonk")
    model = toxicity.train(docs)
    assert accuracy(toxicity.score_toxicity(docs, model, ["doc_id"])) > 0.95
    unseen = spark.createDataFrame([(1, "a zzzoff b zzzoff"), (2, "a b c d")], "doc_id long, text string")
    first, second = (row.score for row in toxicity.score_toxicity(unseen, model, ["doc_id"]).orderBy("doc_id").collect())
    assert first > second
    assert toxicity.score_toxicity(odd_docs, toxicity.train(docs.limit(0)), ["doc_id"]).count() == odd_docs.count()
    assert toxicity.score_toxicity(docs.limit(0), model, ["doc_id"]).count() == 0


def test_toxicity_learns_pairs_of_ordinary_words(spark, monkeypatch):
    rows = []
    for i in range(600):  # invented texts; both classes have the same words, in another order
        words = sentence(i, 40).split()
        words[::8] = ["green bird" if i % 4 == 0 else "bird green"] * len(words[::8])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs), ["doc_id"])
    assert accuracy(scored) > 0.95
    monkeypatch.setattr(toxicity, "LOOKED_UP", 100)  # the most frequent weights stay in memory
    few = toxicity.train(docs)
    assert 0 < len(few[0].keys) <= 100
    assert accuracy(toxicity.score_toxicity(docs, few, ["doc_id"])) > 0.95


def test_toxicity_uses_weights_that_are_not_held_in_memory(spark, monkeypatch):
    docs = labelled(spark, "zzzonk")
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-2, "", 0)], docs.schema)
    whole = toxicity.train(docs)
    monkeypatch.setattr(toxicity, "LOOKED_UP", 20)
    few = toxicity.train(docs)
    assert len(few[0].keys) <= 20 < len(whole[0].keys)

    def scores(model):
        return sorted(map(tuple, toxicity.score_toxicity(docs.unionByName(odd), model, ["doc_id"]).collect()))

    assert np.allclose(scores(few), scores(whole), atol=1e-4)


def plain_log_ratio(labelled, text):
    """The log ratio of a text's likelihoods by two Kneser-Ney models, for one word, calculated pair by pair."""
    pairs = {c: Counter() for c in (0, 1)}
    for words, label in labelled:
        words = ["^", *words.split(), "^"]
        pairs[label].update(zip(words, words[1:]))
    before = {c: Counter(second for _, second in pairs[c]) for c in pairs}
    either = Counter(second for _, second in pairs[0].keys() | pairs[1].keys())

    def share(count, total, kinds, left):
        return max(count - 0.75, 0) / (total - 0.75 * kinds) * (1 - left)

    def by_opening(counts):
        total = Counter()
        for word, count in counts.items():
            total[word[:4]] += count
        return total

    both = sum(map(len, pairs.values()))
    spread = 0.75 * sum(len(by_opening(before[c])) for c in pairs) / both
    left = 0.75 * sum(len(before[c]) for c in pairs) / both

    def word_chance(word, c):
        opened, all_opened = by_opening(before[c]), by_opening(either)
        opening = share(opened[word[:4]], len(pairs[c]), len(opened), spread) + spread * all_opened[word[:4]] / sum(either.values())
        if not either[word]:
            return opening
        return share(before[c][word], len(pairs[c]), len(before[c]), left) + left * opening * either[word] / all_opened[word[:4]]

    def pair_chance(first, second, c):
        after = {k: [n for (a, _), n in pairs[k].items() if a == first] for k in pairs}
        if not (after[0] and after[1]) or (first, second) not in pairs[0].keys() | pairs[1].keys():
            return word_chance(second, c)
        rest = 0.75 * sum(map(len, after.values())) / sum(map(sum, after.values()))
        return share(pairs[c][first, second], sum(after[c]), len(after[c]), rest) + rest * word_chance(second, c)

    words = ["^", *text.split(), "^"]
    known = [(a, b) for a, b in zip(words, words[1:]) if by_opening(either)[b[:4]]]
    return sum(np.log(pair_chance(a, b, 1) / pair_chance(a, b, 0)) for a, b in known) / (len(words) - 1)


def test_toxicity_weights_add_up_to_the_likelihood_ratio(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_TIMES", 1)
    chooser = random.Random(8)
    pool = [*sentence(9, 25).split(), "carton", "cartoon", "cartography"]
    labelled = [(" ".join(chooser.choices(pool, k=12)), int(i % 3 == 0)) for i in range(30)]  # invented texts
    weights = toxicity.learn_weights(spark.createDataFrame(labelled, "text string, label int"))
    texts = [*(text for text, _ in labelled[:9]), " ".join(chooser.choices(pool, k=20)), "cartel unheard carton"]
    found = toxicity.evidence(pa.array(texts, pa.large_string()), weights)[0]
    assert np.allclose(found, [plain_log_ratio(labelled, text) for text in texts], atol=1e-5)


def test_labelled_documents_are_drawn_at_every_size():
    assert drawn_hashes(8_000, 10) == (1 << 63) - 1
    for count in (10**6, 5 * 10**10, 10**14):
        assert drawn_hashes(8_000, count) / (1 << 63) == pytest.approx(8_000 / count)


def test_decontamination_finds_whole_items_only(spark, odd_docs, no_docs):
    items = [(i, sentence(1000 + i, 30)) for i in range(50)] + [(90, None), (91, ""), (92, "tiny item")]
    leak, half = items[7][1], " ".join(items[8][1].split()[:15])
    docs = [(i, sentence(i, 300)) for i in range(30)]
    docs += [(100, sentence(50, 90) + " " + leak.upper() + " " + sentence(51, 90)), (101, half), (102, "a Tiny item!"), (103, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_items(docs, items)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(100, 7), (102, 92)}
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 2
    assert decontamination.drop_contaminated(odd_docs, items).columns == odd_docs.columns
    assert decontamination.drop_contaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_test_items(no_docs, items).count() == 0


def test_index_agrees_with_plain_scores():
    chooser = random.Random(3)
    pool = sentence(5, 60).split()
    items = [" ".join(chooser.choices(pool, k=25)) for _ in range(40)]
    index = decontamination.ItemIndex(items)
    texts = [" ".join(chooser.choices(pool, k=40)) + " " + items[i] for i in range(40)]
    found = {(text, item) for text, item, *_ in index.find(pa.array(texts, pa.large_string()))}
    assert {(i, i) for i in range(40)} <= found


def test_index_keeps_only_filled_blocks():
    items = [sentence(i, 30) for i in range(400)]  # hardly any word stands in two items
    index = decontamination.ItemIndex(items)
    assert len(index.highest) == len(index.block) <= len(index.item)
    for term in range(0, len(index.words), 97):
        entries = slice(index.first_block[term], index.first_block[term + 1])
        own = index.term == term
        wanted = {}
        for item, score in zip(index.item[own], index.score[own]):
            block = item // decontamination.BLOCK_ITEMS
            wanted[block] = max(score, wanted.get(block, 0))
        assert dict(zip(index.block[entries], index.highest[entries])) == wanted


def test_retrieval_accepts_all_that_the_overlap_accepts():
    common = sentence(5, 12).split()
    chooser = random.Random(4)
    items = []
    for i in range(60):  # the rare words stand at both ends
        middle = chooser.choices(common, k=26)
        items.append(" ".join([f"first{i}", f"second{i}", *middle, f"third{i}", f"last{i}"]))
    index = decontamination.ItemIndex(items)
    trimmed = [" ".join(item.split()[2:-2]) for item in items]
    apart = [" ".join(item.split()[:17]) + " " + sentence(6, 500) + " " + " ".join(item.split()[13:]) for item in items]
    for texts in (trimmed, apart):
        found = {(text, item) for text, item, *_ in index.find(pa.array(texts, pa.large_string()))}
        assert {(i, i) for i in range(60)} <= found


def test_license_rules():
    def labels(text):
        return sorted({one.label for one in licenses.detect(text.lower().encode())})

    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache", "apache-2.0"]
    assert labels("CC BY-NC-SA 4.0") == ["cc-by", "cc-by-nc-sa-4.0"]
    assert labels("// SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0-or-later"]
    assert labels("released into the public\ndomain, all rights\n * reserved") == ["all-rights", "public-domain"]
    assert labels("European Union Public Licence v1.1") == ["eupl-1.1"]
    assert all(keyword.isalnum() for keyword in licenses.rules_by_keyword())
    assert labels("summit licensed") == labels("") == []


def kept_by_comparing_all(text):
    """Detections of a text, each compared with all that were kept before it."""
    found = [licenses.Detection(*match.span(), label, priority, phrase) for keyword, rules in licenses.rules_by_keyword().items()
             if keyword in text for label, priority, pattern, phrase in rules for match in pattern.finditer(text)]
    kept = []
    for one in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
        if one.phrase or not any(k.start <= one.start and one.end <= k.end for k in kept if not k.phrase):
            kept.append(one)
    return kept


def test_license_detections_within_others_are_dropped():
    chooser = random.Random(2)
    parts = ["licensed under the apache license, version 2.0", "mit license", "gnu general public license version 3", "cc by-nc-sa 4.0",
             "all rights reserved", "spdx-license-identifier: mit", "apache license", "public domain", "permission is hereby granted"]
    for _ in range(40):
        text = " ".join(chooser.choice(parts) for _ in range(60)).encode()
        assert licenses.detect(text) == kept_by_comparing_all(text)


def test_many_mentions_in_one_text_take_seconds():
    begun = time.monotonic()
    assert len(licenses.detect(b"the mit license, " * 100_000)) >= 100_000
    assert time.monotonic() - begun < 20


def test_license_scan_of_odd_rows(odd_docs, no_docs):
    rows = {row.doc_id: row for row in licenses.scan_licenses(odd_docs).collect()}
    assert (rows[3].n_words, rows[3].detections, rows[3].score) == (0, [], 0)
    assert rows[8].n_words == 40_000
    assert licenses.scan_licenses(no_docs).count() == 0


def test_archives_round_trip(spark):
    long = "é" * 60
    pages = [(1, "http://a/\n b", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "a\r\n\r\nb" * 50)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    streams, target = fresh_path(spark, "streams"), fresh_path(spark, "archives")
    records = warc.find_revisits(warc.write_streams(pages, streams))
    rows = warc.read_archives(warc.normalise(records, streams, target), target).collect()
    found = {row.headers["WARC-Record-ID"]: row for row in rows}
    assert len(found) == 6
    assert found["<urn:page:2>"].headers["WARC-Refers-To"] == "<urn:page:1>" and not found["<urn:page:2>"].payload
    assert bytes(found["<urn:page:6>"].payload) == b"a\r\n\r\nb" * 50
    assert found["<urn:page:1>"].headers["WARC-Payload-Digest"].endswith(hashlib.sha256(long.encode()).hexdigest())
    assert [row.headers["WARC-Type"] for row in rows].count("revisit") == 1
    again = warc.find_revisits(warc.write_streams(pages.union(pages), streams))  # every page id twice
    assert warc.read_archives(warc.normalise(again, streams, target), target).count() == 12
    nothing = warc.write_streams(pages.limit(0), streams)
    assert warc.read_archives(warc.normalise(warc.find_revisits(nothing), streams, target), target).count() == 0


def test_archived_pages_measure_what_is_stored(spark, sf0001, monkeypatch):
    read = warc.read_archives
    # Damage made up for this test: every payload lacks its first byte.
    monkeypatch.setattr(warc, "read_archives", lambda *args: read(*args).withColumn("payload", F.expr("substring(payload, 2)")))
    pages = {row.page_id: (row.html or "").encode()[1:] for row in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    stored = warc.archived_pages(spark, sf0001).filter("record_type = 'response'").collect()
    assert stored
    for row in stored:
        assert (row.payload_bytes, row.payload_digest) == (len(pages[row.page_id]), hashlib.sha256(pages[row.page_id]).hexdigest())
