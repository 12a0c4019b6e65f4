"""Toxicity: how much better a toxic language model explains a text than an ordinary one.

Each class has a Kneser-Ney model of word pairs. A pair's count in the class is discounted, and
the discounted mass goes to the number of different words that the class has before the second
word. That number is discounted in favour of the word's opening letters in the class, and those in
favour of the number of different words before them in all labelled texts, which both classes
share. Rare expressions thus weigh what their words and openings suggest. The discounted mass is taken
from both classes together, and pairs count only where both know the first word; otherwise each
unknown word would speak for the class with fewer texts. The log ratio of the two
likelihoods of the whole text, divided by its words, is evidence. A few toxic words drown in it, so
what words and pairs say clearly for the toxic class is summed apart, too. A logistic curve over the
three sums, fitted on documents that gave no counts, turns them into a score.

Each sum of a text goes over its openings, words and pairs, so the models are one table of weights.
All labelled texts are counted. The most frequent weights, LOOKED_UP at most, are looked up where texts are
read, and the others are joined to the texts that need them. A pair that occurs once says no more than its
words. Texts begin and end with a mark that counts as a word. Null and empty texts have no evidence. Without toxic and
ordinary documents to learn from, the score is the share of toxic labels, or 0.5. Null labels are not
used, repeated rows count each time, an empty table gives no scores, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.groups import hash_bits, may_hold, with_likely_keys
from ratingsmith.llm.scoring import drawn_rows, score_batches, split_number
from ratingsmith.llm.tables import documents, keep
from ratingsmith.llm.words import ALPHANUMERIC, find_words, hash_spans, slices
from ratingsmith.sources.tables import read_table

OPENING_BYTES = 4
#: Words and openings are known by 32 bits of their hash; a pair's key holds both of its words.
HALF = 32
#: Stands before the first word of a text and after the last.
MARK = 1
#: Stand for the first word in the keys of single words and of openings.
ALONE, OPENING = 0, 2
DISCOUNT = 0.75
#: Log ratio that words and pairs reach by chance; only what is above it is clear.
CLEAR = 1.0
#: Log ratio, clear words and clear pairs.
SUMS = ("ratio", "words", "pairs")
#: Pairs that occur less often in labelled texts get no weight of their own.
LEAST_TIMES = 2
#: Weights that are sent to every task, 20 bytes each; the others are joined.
LOOKED_UP = 1 << 20
TOXIC = 0.5
HELD_OUT_PARTS, HELD_OUT = 5, 0
#: The part of the labelled documents that fits the logistic curve instead of giving counts, and how many of them do.
CURVE_PART, CURVE_DOCUMENTS = 1, 20_000


class Expressions(NamedTuple):
    """Words of some texts, with the keys of each word, its opening, and its pair with the word before."""

    text: np.ndarray
    word: np.ndarray
    opening: np.ndarray
    pair: np.ndarray


class Weights(NamedTuple):
    """SUMS by sorted key, and the table (key, SUMS) of the weights that are too many to send to every task."""

    keys: np.ndarray
    sums: np.ndarray
    others: DataFrame | None = None


def find_expressions(texts: pa.Array) -> Expressions:
    words = find_words(texts, ALPHANUMERIC)
    openings = hash_spans(words.data, words.start, np.minimum(words.end, words.start + OPENING_BYTES))
    filled = np.flatnonzero(words.counts())
    ends = words.bounds()[filled + 1]
    word = np.insert((words.hash >> np.uint64(HALF)).view(np.int64), ends, MARK)
    opening = np.insert((openings >> np.uint64(HALF)).view(np.int64), ends, MARK)
    before = np.roll(word, 1)  # the mark that ends one text begins the next
    return Expressions(np.insert(words.text, ends, filled), word, OPENING << HALF | opening, before << HALF | word)


def count_pairs(labelled: DataFrame) -> DataFrame:
    """Each pair of words with its ordinary and toxic count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False) > 0
            pairs, of_toxic = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for row, texts in slices(batch.column("text")):
                found = find_expressions(texts)
                pairs.append(found.pair), of_toxic.append(toxic[row + found.text])
            pair, which, total = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            toxic_times = np.bincount(which, np.concatenate(of_toxic), len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total - toxic_times), pa.array(toxic_times)],
                                             ["pair", "ordinary", "toxic"])

    return keep(labelled.select("text", "label").mapInArrow(count, "pair long, ordinary long, toxic long")
                .groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "word-pairs")


def word_openings(labelled: DataFrame) -> DataFrame:
    """The opening of each word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                found = find_expressions(texts)
                word, first = np.unique(found.word, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(found.opening[first])], ["word", "opening"])

    return labelled.select("text").mapInArrow(find, "word long, opening long").groupBy("word").agg(
        F.min("opening").alias("opening"))


def _chance(count: Column, total: Column | float, kinds: Column | float, left: Column | float) -> Column:
    """Share of a discounted count in all of its class, where `left` of the whole goes to the backoff."""
    return F.greatest(count - DISCOUNT, F.lit(0.0)) / F.greatest(F.lit(total) - DISCOUNT * F.lit(kinds), F.lit(1e-9)) * (1 - F.lit(left))


def weigh(labelled: DataFrame) -> DataFrame | None:
    """(key, SUMS, times) of openings, words and pairs; None if a class has no words.

    A text's sums are those of the weights of all its openings, words and pairs: what a word
    adds to its opening, and a pair to its words, is zero for those never seen.
    """
    def clear(name: str) -> Column:
        return F.greatest(F.col(name) - CLEAR, F.lit(0.0))

    classes = ("ordinary", "toxic")
    pairs = count_pairs(labelled).select("*", F.shiftrightunsigned("pair", HALF).alias("before"),
                                         F.col("pair").bitwiseAND(F.lit((1 << HALF) - 1)).alias("word"))
    words = keep(pairs.groupBy("word").agg(
        F.count(F.lit(1)).alias("all"), F.sum(F.expr("ordinary + toxic")).alias("times"),
        *(F.count_if(F.col(c) > 0).alias(c) for c in classes)).join(word_openings(labelled), "word"), "words")
    openings = keep(words.groupBy("opening").agg(*(F.sum(c).alias(c) for c in ("all", "times", *classes))), "openings")
    total = words.agg(*(F.sum(c).alias(c) for c in ("all", *classes)),
                      *(F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes)).first()
    if not (total["ordinary"] and total["toxic"]):
        return None
    begun = openings.agg(*(F.count_if(F.col(c) > 0).alias(c) for c in classes)).first()
    both = total["ordinary"] + total["toxic"]
    spread = DISCOUNT * (begun["ordinary"] + begun["toxic"]) / both
    left = DISCOUNT * (total["ordinary_words"] + total["toxic_words"]) / both
    openings = openings.select("opening", "times", F.col("all").alias("opening_all"), *(
        (_chance(F.col(c), total[c], begun[c], spread) + spread * F.col("all") / total["all"]).alias(f"{c}_opening")
        for c in classes)).withColumn("by_opening", F.log(F.col("toxic_opening") / F.col("ordinary_opening")))
    words = words.join(openings.drop("times"), "opening").select("word", "times", "by_opening", *(
        (_chance(F.col(c), total[c], total[f"{c}_words"], left)
         + left * F.col(f"{c}_opening") * F.col("all") / F.col("opening_all")).alias(f"{c}_word") for c in classes))
    words = keep(words.withColumn("alone", F.log(F.col("toxic_word") / F.col("ordinary_word"))), "word-models")
    followed = pairs.groupBy("before").agg(
        *(F.sum(c).alias(f"{c}_after") for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes)
    ).filter("ordinary_after > 0 AND toxic_after > 0").withColumn(
        "left", DISCOUNT * F.expr("(ordinary_kinds + toxic_kinds) / (ordinary_after + toxic_after)"))
    chance = {c: _chance(F.col(c), F.col(f"{c}_after"), F.col(f"{c}_kinds"), F.col("left")) + F.col("left") * F.col(f"{c}_word")
              for c in classes}
    together = (pairs.filter(F.col("ordinary") + F.col("toxic") >= LEAST_TIMES)
                .join(words.select("word", "alone", *(f"{c}_word" for c in classes)), "word").join(followed, "before")
                .select(F.col("pair").alias("key"), (F.log(chance["toxic"] / chance["ordinary"]) - F.col("alone")).alias("ratio"),
                        F.lit(0.0).alias("words"), F.expr("ordinary + toxic").alias("times")).withColumn("pairs", clear("ratio")))
    single = words.select(F.col("word").alias("key"), F.expr("alone - by_opening").alias("ratio"),
                          (clear("alone") - clear("by_opening")).alias("words"), "times", F.lit(0.0).alias("pairs"))
    begins = openings.select(F.col("opening").alias("key"), F.col("by_opening").alias("ratio"),
                             clear("by_opening").alias("words"), "times", F.lit(0.0).alias("pairs"))
    rows = begins.unionByName(single).unionByName(together)
    return keep(rows.select("key", "times", *(F.col(name).cast("float").alias(name) for name in SUMS)), "weights")


def learn_weights(labelled: DataFrame) -> Weights:
    """All weights; those that occur most often in all rows are held in memory."""
    table = weigh(labelled)
    if table is None:
        return Weights(np.zeros(0, np.int64), np.zeros((0, len(SUMS)), np.float32))
    level = F.floor(8 * F.log2("times"))  # some hundred levels at most
    lowest, held = 0, 0
    for at, count in table.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += count
        if held > LOOKED_UP:
            lowest = at + 1
            break
    chosen = table.filter(level >= lowest).select("key", *SUMS).toArrow().sort_by("key")
    others = table.filter(level < lowest).select("key", *SUMS) if lowest else None
    return Weights(chosen["key"].to_numpy(), np.column_stack([chosen[name].to_numpy() for name in SUMS]), others)


def add_up(found: Expressions, texts: int, weights: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """SUMS of each text by the weights in memory, then text and key of each expression that has none there."""
    sums, text, key = np.zeros((len(SUMS), texts)), [], []
    for keys in (found.opening, found.word, found.pair):
        there = np.zeros(len(keys), bool)
        if len(weights.keys):
            at = np.minimum(np.searchsorted(weights.keys, keys), len(weights.keys) - 1)
            there = weights.keys[at] == keys
            for total, weight in zip(sums, weights.sums[at[there]].T, strict=True):
                total += np.bincount(found.text[there], weight, texts)
        text.append(found.text[~there]), key.append(keys[~there])
    return sums, np.concatenate(text), np.concatenate(key)


def evidence(texts: pa.Array, weights: Weights) -> np.ndarray:
    """SUMS of each text by the weights in memory, divided by its words; 0 without words."""
    found = find_expressions(texts)
    return add_up(found, len(texts), weights)[0] / np.maximum(np.bincount(found.text, minlength=len(texts)), 1)


def full_evidence(docs: DataFrame, weights: Weights, kept: list[str]) -> DataFrame:
    """`kept` (a struct of those columns) and SUMS of each document by all weights, divided by its words.

    Expressions that may have a weight outside memory are listed with their document and joined with
    those weights. They are the rarer ones, so they are few in most texts.
    """
    bits = hash_bits(weights.others, F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 27)))
    shared = docs.sparkSession.sparkContext.broadcast((weights._replace(others=None), bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bits = shared.value
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                found = find_expressions(texts)
                sums, text, key = add_up(found, len(texts), held)
                hashes = key.view(np.uint64)
                likely = np.flatnonzero(may_hold(bits, hashes ^ (hashes >> np.uint64(27))))
                likely = likely[np.argsort(text[likely], kind="stable")]
                ends = np.cumsum(np.bincount(text[likely], minlength=len(texts)))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(key[likely]))
                length = np.maximum(np.bincount(found.text, minlength=len(texts)), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kept").slice(row, len(texts)), *map(pa.array, sums), pa.array(length), lists], names)

    names = ["kept", *SUMS, "length", "keys"]
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in kept)).alias("kept"), "text")
    schema = rows.select("kept", *(F.lit(0.0).alias(name) for name in SUMS), F.lit(0).cast("long").alias("length"),
                         F.array(F.lit(0).cast("long")).alias("keys")).schema
    found = keep(rows.mapInArrow(find, schema).withColumn("row", F.monotonically_increasing_id()), "toxicity-sums")
    more = (found.select("row", F.explode("keys").alias("key")).join(weights.others, "key")
            .groupBy("row").agg(*(F.sum(name).alias(f"more_{name}") for name in SUMS)))
    return found.join(more, "row", "left").select("kept", *(
        ((F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0))) / F.col("length")).alias(name) for name in SUMS))


def fit_curve(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slopes of each row of `values`, then the offset, of the logistic curve that best explains the labels."""
    scale = np.append(np.maximum(np.abs(values).max(axis=1), 1e-9), 1)
    inputs, found = np.vstack([values, np.ones(len(labels))]) / scale[:, None], np.zeros(len(values) + 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        slope = inputs @ (weights * (labels - chance)) - 1e-3 * found
        bend = (inputs * (weights * chance * (1 - chance))) @ inputs.T + 1e-3 * np.eye(len(found))
        found = found + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return found / scale


def train(labelled: DataFrame) -> tuple[Weights, np.ndarray]:
    """Weights and curve from `doc_id`, `text` and `label` (1: toxic) of all rows."""
    labelled = keep(labelled.filter("label IS NOT NULL").select("doc_id", "text", "label"), "labelled-texts")
    part = split_number(F.col("doc_id"), HELD_OUT_PARTS)
    weights = learn_weights(labelled.filter(part != CURVE_PART))
    drawn = drawn_rows(labelled.filter(part == CURVE_PART), CURVE_DOCUMENTS)
    if weights.others is None:
        shared = labelled.sparkSession.sparkContext.broadcast(weights)
        points = score_batches(drawn, lambda texts: evidence(texts, shared.value), ["label"], SUMS).toArrow()
    else:
        points = full_evidence(drawn, weights, ["label"]).select("kept.label", *SUMS).toArrow()
    if not len(points):
        return weights, np.array([1.0] * len(SUMS) + [0.0])
    values = np.array([points[name].to_numpy() for name in SUMS])
    return weights, fit_curve(values, points["label"].to_numpy().astype(float), np.ones(len(points)))


def score_toxicity(docs: DataFrame, model: tuple[Weights, np.ndarray], keep: list[str]) -> DataFrame:
    """`keep` columns and the toxicity `score` of each document."""
    if model[0].others is not None:
        weights, (*slopes, offset) = model
        total = sum((F.col(name) * float(slope) for name, slope in zip(SUMS, slopes, strict=True)), F.lit(float(offset)))
        return full_evidence(docs, weights, keep).select("kept.*", (1 / (1 + F.exp(-total))).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> np.ndarray:
        weights, (*slopes, offset) = shared.value
        return 1 / (1 + np.exp(-(slopes @ evidence(texts, weights) + offset)))[None]

    return score_batches(docs, score, keep, ("score",))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from learning."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = labels.filter(F.col("label").isNotNull() & (split_number(F.col("doc_id"), HELD_OUT_PARTS) != HELD_OUT))
    labelled = with_likely_keys(docs.select("doc_id", "text"), labels, "doc_id").join(labels, "doc_id")
    return score_toxicity(docs, train(labelled), ["doc_id"]).select(
        "doc_id", (split_number(F.col("doc_id"), HELD_OUT_PARTS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
