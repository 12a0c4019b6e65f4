"""License scan: finds license notices in whole texts with ordered signature rules.

A text is first searched for a few keywords; only the rules of keywords that it holds are tried.
Detections are then settled by priority, then by length: one that lies within a stronger one is
dropped. The phrases in `license_rules.PHRASES` always stay. The score is the priority of the
strongest detection as a share of 100, and 0 without any. Null texts count as empty.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.license_rules import PHRASES, RULES, SPDX_IDS, SPDX_TAG
from ratingsmith.llm.tables import documents
from ratingsmith.llm.words import ALPHANUMERIC, find_words, slices

PHRASE_PRIORITY = 60
SPDX_PRIORITY = 95
LETTER, BETWEEN = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"


class Rule(NamedTuple):
    label: str
    priority: int
    pattern: re.Pattern[bytes]
    phrase: bool


class Detection(NamedTuple):
    """`start` and `end` count bytes of the text in UTF-8."""

    start: int
    end: int
    label: str
    priority: int
    phrase: bool


def _rule(label: str, priority: int, pattern: str, phrase: bool = False) -> Rule:
    # The first letter stands before the check that no letter precedes it, for a fast search.
    body = pattern.encode().replace(b" ?", b"\0").replace(b" ", BETWEEN).replace(b"\0", b"(?:" + BETWEEN + b")?")
    return Rule(label, priority, re.compile(b"(?<!" + LETTER + b")(?:" + body + b")(?!" + LETTER + b")"), phrase)


@functools.lru_cache(maxsize=1)
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    """All rules under the keyword that a text must hold for them."""
    found: dict[bytes, list[Rule]] = {}
    for keyword, lines in RULES.items():
        for line in lines.strip().splitlines():
            label, priority, pattern = line.split(None, 2)
            found.setdefault(keyword.encode(), []).append(_rule(label, int(priority), pattern))
    for label, phrase in PHRASES.items():
        keyword = b"license" if phrase.endswith("license") else phrase.split()[0].encode()
        found[keyword].append(_rule(label, PHRASE_PRIORITY, phrase, phrase=True))
    for name in SPDX_IDS.split():
        identifier = " ".join(re.findall("[0-9a-z]+", name.lower()))
        found.setdefault(b"spdx", []).append(_rule(name.lower(), SPDX_PRIORITY, f"{SPDX_TAG} {identifier}"))
    return found


def detect(text: bytes) -> list[Detection]:
    """Detections in a text whose A-Z are folded, after weaker ones within others are dropped."""
    found = []
    for keyword, rules in rules_by_keyword().items():
        if keyword in text:
            for label, priority, pattern, phrase in rules:
                found += [Detection(*match.span(), label, priority, phrase) for match in pattern.finditer(text)]
    found.sort(key=lambda d: (-d.priority, d.start - d.end, d.start, d.label))
    kept: list[Detection] = []
    # The widest stretches kept so far; both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for one in found:
        at = bisect.bisect_right(starts, one.start)
        if not one.phrase:
            if at and ends[at - 1] >= one.end:
                continue
            first, last = bisect.bisect_left(starts, one.start), bisect.bisect_right(ends, one.end)
            starts[first:last], ends[first:last] = [one.start], [one.end]
        kept.append(one)
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, score and detections (label, first word, words, priority, phrase) of each text."""
    detection = "struct<label string, first_word long, n_words long, priority int, phrase boolean>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                           ("priority", pa.int32()), ("phrase", pa.bool_())])
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                words = find_words(texts, ALPHANUMERIC)
                bounds, data = words.bounds(), words.data.tobytes()
                detections, scores = [], []
                for text, (start, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
                    found = detect(data[start:end])
                    places = [(np.searchsorted(words.start, start + one.start) - bounds[text],
                               np.searchsorted(words.start, start + one.end) - bounds[text]) for one in found]
                    detections.append([{"label": one.label, "first_word": int(a), "n_words": int(b - a),
                                        "priority": one.priority, "phrase": one.phrase}
                                       for one, (a, b) in zip(found, places, strict=True)])
                    scores.append(max((one.priority for one in found), default=0) / 100)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(np.diff(bounds)), pa.array(scores),
                     pa.array(detections, pa.list_(kinds))], ["doc_id", "n_words", "score", "detections"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, score double, detections array<{detection}>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license labels, with the places of the four best-known phrases."""
    found = scan_licenses(documents(spark, tables_dir))
    base = F.filter("detections", lambda d: d["phrase"])
    places = F.transform(base, lambda d: d["first_word"])

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"), "score")
