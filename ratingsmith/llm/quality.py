"""Quality classifier: logistic regression over hashed word n-grams.

Each text is read as words and runs of punctuation. Single ones and neighbouring pairs are
hashed to weights, and a text's score is the logistic function of a sparse dot product. A word
that repeats the one before it counts as the same feature whatever the word is. Weights are
learned with follow-the-regularised-leader updates, one document at a time, on a bounded sample
of labelled documents; every document is scored on its whole text.

Null and empty texts get the score of the bias alone. Without labelled documents every score
is 0.5. Labels that are null are not used. Repeated rows are scored, and learned from, each; an empty
table gives no scores; other columns, also one called `score`, are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.scoring import drawn_rows, score_batches, split_number
from ratingsmith.llm.tables import documents
from ratingsmith.llm.words import WORDS_AND_SIGNS, find_words, mix, slices
from ratingsmith.sources.tables import read_table

#: Weights; the last one is the bias.
WEIGHTS = 1 << 20
#: Labelled documents used for learning, at most (about: they are drawn by hash).
TRAINING_DOCUMENTS = 8_000
EPOCHS = 2
#: Learning rate, its smoothing, and the strengths of absolute and squared regularisation.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1
#: A document with at least this score is good.
GOOD = 0.7
HELD_OUT_PARTS, HELD_OUT = 4, 2


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, weight number, value) of every word and pair; values of a text have length 1 or so."""
    words = find_words(texts, WORDS_AND_SIGNS, fold=False)
    pairs = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])
    pairs[words.hash[:-1] == words.hash[1:]] = 1
    together = words.text[:-1] == words.text[1:]
    text = np.concatenate([words.text, words.text[1:][together]])
    feature = (np.concatenate([words.hash, pairs[together]]) % np.uint64(WEIGHTS - 1)).astype(np.int64)
    sizes = np.bincount(text, minlength=words.texts)
    return text, feature, 1 / np.sqrt(np.maximum(sizes, 1))[text]


def learn(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after EPOCHS passes over the documents in the order given."""
    examples = []
    for row, part in slices(texts):
        text, feature, value = ngram_features(part)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(1, len(part)))
        for at, (which, values) in enumerate(
                zip(np.split(feature[order], cuts), np.split(value[order], cuts), strict=True)):
            which, places = np.unique(which, return_inverse=True)
            examples.append((np.append(which, WEIGHTS - 1).astype(np.int32),
                             np.append(np.bincount(places, values, len(which)), 1.0).astype(np.float32),
                             labels[row + at]))
    gradient, squares = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(EPOCHS):
        for which, values, label in examples:
            z, n = gradient[which], squares[which]
            weights = _weights(z, n)
            step = (1 / (1 + np.exp(-weights @ values)) - label) * values
            more = n + step * step
            gradient[which] = z + step - (np.sqrt(more) - np.sqrt(n)) / ALPHA * weights
            squares[which] = more
    return _weights(gradient, squares).astype(np.float32)


def _weights(gradient: np.ndarray, squares: np.ndarray) -> np.ndarray:
    shrunk = np.sign(gradient) * np.maximum(np.abs(gradient) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(squares)) / ALPHA + L2)


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learned from `text` and `label` of a bounded number of rows, drawn by `doc_id`."""
    labelled = labelled.filter("label IS NOT NULL")
    drawn = drawn_rows(labelled, TRAINING_DOCUMENTS)

    def fit(batches):
        batches = list(batches)
        if batches:
            rows = pa.Table.from_batches(batches).sort_by("order")
            weights = learn(rows["text"].combine_chunks(), rows["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    rows = drawn.select("text", F.col("label").cast("double").alias("label"),
                        F.xxhash64("doc_id", F.lit(1)).alias("order"))
    found = rows.repartition(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(WEIGHTS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """`keep` columns and the quality `score` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> np.ndarray:
        text, feature, value = ngram_features(texts)
        total = np.bincount(text, shared.value[feature] * value, len(texts)) + shared.value[-1]
        return 1 / (1 + np.exp(-total))[None]

    return score_batches(docs, score, keep, ("score",))


def training_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with quality labels, without the part that is held out for tests."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return (docs.select("doc_id", "text").join(labels, "doc_id")
            .filter(split_number(F.col("doc_id"), HELD_OUT_PARTS) != HELD_OUT))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    docs = documents(spark, tables_dir)
    weights = train(training_rows(spark, docs, tables_dir))
    return score_quality(docs, weights, ["doc_id"]).select(
        "doc_id", (split_number(F.col("doc_id"), HELD_OUT_PARTS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
