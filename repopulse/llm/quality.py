"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

Besides the words themselves, n-grams of word shapes (capitals, digits, symbols, repetition of the
word before) count, so that junk is told by its form in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, bounded, read_table
from repopulse.llm.hashing import STEP, Words, hash_words, mix
from repopulse.llm.labels import fold, labelled

BITS = 18
ROWS_A_LEARNER = 2000
EPOCHS = 3
#: FTRL-proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
SCALE = 8.0


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 16, np.uint8)  # symbols
    for chars, kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 4), (b".,;:?'\"()-", 8)):
        kinds[list(chars)] = kind
    kinds[128:] = 32
    return kinds


KINDS = _byte_kinds()


def features(w: Words) -> np.ndarray:
    """Four feature numbers for every word: itself, its pair with the word before, and pairs and triples of shapes."""
    n = len(w.hashes)
    if not n:
        return np.zeros((4, 0), np.int64)
    kinds = KINDS.take(w.data)
    kinds[w.data <= 32] = 0
    shape = np.bitwise_or.reduceat(kinds, w.starts).astype(np.uint64)
    back = np.zeros((2, n), np.uint64)
    shape[1:] |= (w.hashes[1:] == w.hashes[:-1]).astype(np.uint64) << np.uint64(6)
    shape += np.uint64(1)
    back[0, 1:], back[1, 2:] = shape[:-1], shape[:-2]
    first = w.bounds[:-1][np.diff(w.bounds) > 0]
    shape[first] &= np.uint64(~64 & 0xFF)
    back[:, first] = 0
    back[1, first[first + 1 < n] + 1] = 0
    before = np.concatenate([np.zeros(1, np.uint64), w.hashes[:-1]])
    before[first] = 0
    pair = shape * np.uint64(256) + back[0]
    grams = (w.hashes, w.hashes * STEP + before, pair, pair * np.uint64(256) + back[1] + np.uint64(1 << 40))
    return np.stack([(mix(g + np.uint64(i)) >> np.uint64(64 - BITS)).astype(np.int64) for i, g in enumerate(grams)])


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """One learner's weights; the last one is the bias."""
    z, n = np.zeros((2, (1 << BITS) + 1))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x, y = rows[i]
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) > L1, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2), 0)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)


def train(sample: DataFrame) -> np.ndarray:
    """The mean of the weights that learners reach on a few thousand rows (``doc_id``, ``text``, ``label``) each.

    Rows are dealt and ordered by their ids, so the same sample gives the same weights in any order.
    Weights are 0, and every score 0.5, if there is nothing to learn from.
    """
    spark = sample.sparkSession
    bounded(spark)
    learners = max(1, round(sample.count() / ROWS_A_LEARNER))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = batch["label"].to_pylist()
            for at, w in hash_words(batch["text"]):
                found = features(w)
                for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:])):
                    index, count = np.unique(found[:, a:b], return_counts=True)
                    rows.append((np.append(index, 1 << BITS).astype(np.int32), np.append(count * (SCALE / max(b - a, 1)), 1.0).astype(np.float32), labels[at + i]))
        if rows:
            weights = _train(rows)
            index = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(weights[index])], ["i", "w"])

    own = (sample.select("doc_id", "text", F.col("label").cast("int")).repartition(learners, F.xxhash64("doc_id"))
           .sortWithinPartitions("doc_id", "text", "label").drop("doc_id"))
    weights = np.zeros((1 << BITS) + 1)
    for r in own.mapInArrow(run, "i long, w double").groupBy("i").agg(F.sum("w").alias("w")).toPandas().itertuples():
        weights[r.i] = r.w / learners
    return weights


def score(docs: DataFrame, weights: np.ndarray, into: str = "score") -> DataFrame:
    """Add the probability of label 1 for every whole text; null and empty texts get the bias alone."""
    known = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out = np.zeros(len(batch))
        for at, w in hash_words(batch["text"]):
            each = np.concatenate([[0.0], np.cumsum(known.value.take(features(w)).sum(0, dtype=np.float64))])
            out[at:at + len(w.bounds) - 1] = np.diff(each[w.bounds]) * SCALE / np.maximum(np.diff(w.bounds), 1)
        return {into: pa.array(1 / (1 + np.exp(-np.clip(out + known.value[-1], -30, 30))))}

    return add_columns(docs, make, **{into: "double"})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the fourth of the labels held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    weights = train(labelled(docs.where(~held_out), read_table(spark, tables_dir, "labels"), "quality"))
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
