"""Collocations of each language: phrases whose words stand together far more often than apart.

Phrases are counted with suffix trees cut off at the longest phrase, built group by group:

1. Pairs of neighbouring words are counted. A longer phrase is never more frequent than its pairs,
   so a text's suffixes need to go on only as far as their pairs may be frequent enough.
2. Equal suffixes of a task are added up, and all are dealt into groups that follow one another in
   word order. A group holds as many word prefixes as its budget allows; a prefix with too many
   suffixes for one group goes on in the next, split by its later words.
3. Each group's subtree is built from its sorted suffixes, and a phrase's count is the total of the
   leaves below it. Nodes that a border cuts through are added up afterwards.

A-Z is folded. Words are runs of anything but blanks and tabs, and phrases don't reach over
`.,;:!?` or line breaks. Null texts are empty, and a null language is `und`. Repeated rows count each time.
Ties in the ranking are broken by count and phrase, and without documents there are no rows.
Other columns of the table are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm.groups import hash_bits, may_hold
from ratingsmith.llm.tables import documents, keep
from ratingsmith.llm.words import Words, find_words, hash_spans, mix, slices

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2_000
UNKNOWN_LANGUAGE = "und"
#: Suffixes in a group, about.
GROUP_SUFFIXES = 1_000_000
#: Slices of text whose equal suffixes are added up before they leave the task.
SLICES_TOGETHER = 8
ROWS_AT_ONCE = 20_000

#: 1 for the characters of words, 2 for those that end a piece, 0 for blanks and tabs.
PIECES = np.ones(256, dtype=np.uint8)
PIECES[[9, 32]] = 0
PIECES[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: In sort keys 0 ends a word and every byte is one higher, so a phrase stands right before its continuations.
RAISED = np.arange(1, 257).astype(np.uint8)
LOWERED = np.arange(-1, 255).astype(np.uint8)
LOWERED[0] = ord(" ")


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of the given stretches of `data`, one after another."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    return offsets, data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]


def binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Pieces:
    """The words of one slice of texts, with the pairs that stand next to each other in a piece."""

    def __init__(self, texts: pa.Array, languages: np.ndarray) -> None:
        self.words: Words = find_words(texts, PIECES)
        is_word = PIECES[self.words.data[self.words.start]] == 1
        self.start, self.end = self.words.start[is_word], self.words.end[is_word]
        text, piece = self.words.text[is_word], np.cumsum(~is_word)[is_word]
        self.language = languages[text]
        self.joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        hashes = self.words.hash[is_word]
        self.pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:] + self.language[1:])

    def suffixes(self, may_be_frequent: np.ndarray) -> tuple[np.ndarray, Callable[[np.ndarray], pa.Array]]:
        """A hash of the suffix that begins at each word, and a function that gives chosen ones as sort keys."""
        goes_on = self.joined & may_hold(may_be_frequent, self.pairs)
        length, further = np.ones(len(self.start), np.int64), np.ones(len(self.start), bool)
        for step in range(LONGEST - 1):
            further &= np.concatenate([goes_on[step:], np.zeros(min(step + 1, len(further)), bool)])
            length += further
        ends = np.concatenate([[0], np.cumsum(self.end - self.start + 1)])
        data = RAISED[spans(np.append(self.words.data, np.uint8(0)), self.start, self.end + 1)[1]]
        data[ends[1:] - 1] = 0
        first, last = ends[:-1], ends[np.arange(len(length)) + length] - 1
        return (hash_spans(data, first, last) ^ self.language,
                lambda chosen: binary(*spans(data, first[chosen], last[chosen])))


def language_hashes(languages: pa.Array) -> np.ndarray:
    found = languages.dictionary_encode()
    names = binary_hashes([name.encode() for name in found.dictionary.to_pylist()])
    return names[found.indices.to_numpy(zero_copy_only=False)]


def binary_hashes(names: list[bytes]) -> np.ndarray:
    end = np.cumsum([len(name) for name in names], dtype=np.int64)
    return hash_spans(np.frombuffer(b"".join(names), np.uint8), end - [len(name) for name in names], end)


def added_up(hashes: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct hashes, where each stands first, total of its counts)."""
    distinct, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return distinct, first, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def by_slices(batches: Iterator[pa.RecordBatch], reduce: Callable[[pa.Array, Pieces], tuple]) -> Iterator[list[tuple]]:
    """What `reduce` keeps of the languages and pieces of each slice, for SLICES_TOGETHER slices at a time."""
    together = []
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            languages = batch.column("lang").slice(row, len(texts))
            together.append(reduce(languages, Pieces(texts, language_hashes(languages))))
            if len(together) == SLICES_TOGETHER:
                yield together
                together = []
    if together:
        yield together


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """The hashes of pairs that stand `least` times, as bits; see `hash_bits`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for together in by_slices(batches, lambda _, pieces: pieces.pairs[pieces.joined]):
            pairs, times = np.unique(np.concatenate(together), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times)], ["pair", "n"])

    found = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return hash_bits(found.filter(F.col("n") >= least), F.col("pair"))


def suffix_counts(docs: DataFrame, may_be_frequent: np.ndarray) -> DataFrame:
    """lang, suffix (as a sort key) and how often it stands, added up within each task."""

    def distinct(languages: pa.Array, pieces: Pieces) -> tuple:
        found, as_keys = pieces.suffixes(may_be_frequent)
        hashes, first, n = np.unique(found, return_index=True, return_counts=True)
        text = np.searchsorted(pieces.words.offsets, pieces.start[first], side="right") - 1
        return hashes, n, languages.take(pa.array(text)).cast(pa.string()), as_keys(first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for together in by_slices(batches, distinct):
            hashes, times, languages, keys = zip(*together, strict=True)
            _, first, n = added_up(hashes, times)
            rows = pa.table({"lang": pa.chunked_array(languages), "suffix": pa.chunked_array(keys)})
            for at in range(0, len(first), ROWS_AT_ONCE):
                some = rows.take(pa.array(first[at : at + ROWS_AT_ONCE])).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [some["lang"].chunk(0), some["suffix"].chunk(0).cast(pa.binary()), pa.array(n[at : at + ROWS_AT_ONCE])],
                    ["lang", "suffix", "n"])

    return docs.mapInArrow(count, "lang string, suffix binary, n long")


def subtree_totals(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases of sorted suffixes with their totals, read batch by batch.

    Totals below `least` are left out unless the phrase reaches the edge of its batch, where more may follow.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys, n = batch.column("suffix").cast(pa.large_binary()), batch.column("n").to_numpy()
            offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset : keys.offset + len(keys) + 1]
            data = np.frombuffer(keys.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            start, last = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
            stops = np.append(np.flatnonzero(data == 0), len(data))
            language = language_hashes(batch.column("lang"))
            rows, ends, totals, lengths = [], [], [], []
            for length in range(1, LONGEST + 1):
                stop = np.searchsorted(stops, start) + length - 1
                end = np.minimum(stops[np.minimum(stop, len(stops) - 1)], last)
                inside = np.ones(len(n), bool) if length == 1 else before < last
                before = end
                node = np.where(inside, hash_spans(data, start, end) ^ language, np.uint64(0))
                first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
                total = np.add.reduceat(n, first)
                chosen = total >= least
                chosen[[0, -1]] = True
                chosen &= inside[first]
                rows.append(first[chosen]), ends.append(end[first[chosen]]), totals.append(total[chosen])
                lengths.append(np.full(chosen.sum(), length, np.int32))
            row = np.concatenate(rows)
            at, text = spans(data, start[row], np.concatenate(ends))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(row)), binary(at, LOWERED[text]).cast(pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate(lengths)), pa.array(np.concatenate(totals))], ["lang", "phrase", "words", "f"])

    return build


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, f) of phrases of up to LONGEST words that stand `least` times, and (lang, n) of all words."""
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    suffixes = keep(suffix_counts(texts, frequent_pairs(texts, least)), "suffixes")
    groups = max(1, suffixes.count() // GROUP_SUFFIXES)
    parts = max(groups, suffixes.sparkSession.sparkContext.defaultParallelism)
    phrases = (suffixes.repartitionByRange(parts, "lang", "suffix").sortWithinPartitions("lang", "suffix")
               .mapInArrow(subtree_totals(least), "lang string, phrase string, words int, f long")
               .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter(F.col("f") >= least))
    return keep(phrases, "phrases"), suffixes.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Each language's `top` phrases by how much more often they stand than their parts would by chance.

    A phrase is cut in two wherever that makes it least surprising: `a` is its count, `l` and `r`
    are those of the parts, `n` is the number of words, and the score is 1000 a n / (l r), rounded
    down. Phrases that only ever stand within the same longer one are left out.
    """
    phrases, totals = phrase_counts(docs, least)
    longer = phrases.filter("words > 1").withColumn("w", F.split("phrase", " "))
    inner = longer.filter("words > 2").select("lang", "f", F.explode(F.array(
        F.array_join(F.slice("w", F.lit(1), F.col("words") - 1), " "),
        F.array_join(F.slice("w", F.lit(2), F.col("words") - 1), " "))).alias("phrase")).distinct()
    part = phrases.select("lang", "phrase", "f")
    cuts = (longer.join(inner, ["lang", "phrase", "f"], "left_anti")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice("w", F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " "))
            .join(part.toDF("lang", "first", "l"), ["lang", "first"])
            .join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(totals, "lang"))
    # Products of counts take more than 64 bits.
    score = F.expr("(cast(f as decimal(16)) * cast(n as decimal(16)) * 1000BD)"
                   " div (cast(l as decimal(16)) * cast(r as decimal(16)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top phrases of each language of the documents table."""
    return collocations(documents(spark, tables_dir))
