"""Log-probabilities of texts under a neural model of word classes.

A word's class follows from its ending. A log-bilinear model, trained by noise-contrastive
estimation on the class pairs of the whole training text, gives the probability of the next
word's class; the word's share of its class comes from corpus counts. Every distribution sums to
one over the known words and one unknown word per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.batches import bounded, read_table
from repopulse.llm.hashing import Words, hash_words, mix
from repopulse.llm.labels import fold
from repopulse.session import shared_dir

#: Word classes; class 0 is the end of a text, and what stands before its first word.
CLASSES = 1024
#: Most words that workers hold in memory with their counts; the counts of the others are joined.
MOST_HELD = 500_000
#: Width of the vectors, noise words for each true one, steps, and learning rate.
WIDTH, NOISE, STEPS, RATE = 16, 4, 150, 0.1
END = 1  # stands for the end token's hash
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def with_ends(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of a block's tokens, an end after each text's words, and the texts' bounds."""
    classes = np.zeros(len(w.hashes), np.uint64)
    length = w.ends - w.starts
    for back in range(1, 4):
        reach = length >= back
        classes[reach] = classes[reach] * np.uint64(256) + LOWER[w.data[w.ends[reach] - back]]
    classes = (mix(classes) % np.uint64(CLASSES - 1)).astype(np.int64) + 1
    return np.insert(w.hashes, w.bounds[1:], END), np.insert(classes, w.bounds[1:], 0), w.bounds + np.arange(len(w.bounds))


def pairs(classes: np.ndarray) -> np.ndarray:
    """For every token, the class before and its own as one number; a text's first token follows an end."""
    return np.concatenate([[0], classes[:-1]]) * CLASSES + classes


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash``, ``class`` and count ``n`` of every different token of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [with_ends(w)[:2] for _, w in hash_words(batch["text"])]
            if tokens:
                hashes, classes = map(np.concatenate, zip(*tokens))
                order = np.argsort(hashes)
                hashes = hashes[order]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(classes[order][first].astype(np.int32)),
                                                  pa.array(np.diff(np.append(first, len(hashes))))], ["hash", "class", "n"])

    return texts.select("text").mapInArrow(run, "hash long, class int, n long").groupBy("hash", "class").agg(F.sum("n").alias("n"))


def class_pairs(texts: DataFrame) -> np.ndarray:
    """How often each class follows each class, over all texts: a square array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**2, np.int64)
        for batch in batches:
            for _, w in hash_words(batch["text"]):
                seen += np.bincount(pairs(with_ends(w)[1]), minlength=CLASSES**2)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["at", "n"])

    total = texts.select("text").mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CLASSES**2)
    out[total["at"].to_numpy(np.int64)] = total["n"]
    return out.reshape(CLASSES, CLASSES)


def train(seen: np.ndarray) -> np.ndarray:
    """Log10 probability of each class (column) after each class (row), from a log-bilinear model.

    The score of a next class is the product of two vectors plus a bias. Training tells the pairs
    that were seen from pairs with noise, drawn by overall frequency; all pairs enter every step,
    weighted by their number, so none need be drawn.
    """
    rng = np.random.default_rng(0)
    noise = (seen.sum(0) + 0.5) / (seen.sum() + 0.5 * CLASSES)
    true = (seen / max(seen.sum(), 1)).astype(np.float32)
    false = (NOISE * true.sum(1, keepdims=True) * noise).astype(np.float32)
    p = [rng.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32), rng.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32), np.log(noise).astype(np.float32)]
    means, squares = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, STEPS + 1):
        odds = p[0] @ p[1].T + (p[2] - np.log(NOISE * noise).astype(np.float32))
        off = (true + false) / (1 + np.exp(-odds)) - true
        for i, g in enumerate((off @ p[1], off.T @ p[0], off.sum(0))):
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            p[i] = p[i] - np.float32(RATE * (1 - step / (STEPS + 1))) * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-9)
    scores = p[0] @ p[1].T + p[2]
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


class Model(NamedTuple):
    """What workers need: ``classes`` is the model less each class's size; the most frequent words with log10(count+1)."""

    classes: np.ndarray
    words: np.ndarray
    logs: np.ndarray


def _score_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text, and one for each of its words whose count is not at hand."""
    for batch in batches:
        for at, w in hash_words(batch["text"]):
            m: Model = model.value
            hashes, classes, bounds = with_ends(w)
            place = np.minimum(np.searchsorted(m.words, hashes), len(m.words) - 1)
            held = m.words[place] == hashes
            sums = np.zeros((3, len(hashes) + 1))
            np.cumsum([held, np.where(held, m.logs[place], 0), m.classes[pairs(classes)]], axis=1, out=sums[:, 1:])
            known, logs, of_classes = np.diff(sums[:, bounds])
            ids = [batch[c].slice(at, len(bounds) - 1) for c in ("doc_id", "text_key")]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            rest = ~held
            n, more = len(ids[0]), int(rest.sum())
            column = lambda of_text, of_word, kind: pa.array(np.concatenate([of_text, np.broadcast_to(of_word, more)]).astype(kind))
            yield pa.RecordBatch.from_arrays(
                [*(pa.concat_arrays([c, c.take(pa.array(text[rest]))]) for c in ids), column(mix(np.arange(n, dtype=np.uint64)).view(np.int64), hashes[rest].view(np.int64), np.int64),
                 column(np.zeros(n), 1, np.int32), column(np.diff(bounds), 0, np.int64), column(known, 0, np.int64), column(logs, 0, float),
                 column(of_classes, 0, float)], ["doc_id", "text_key", "hash", "looked_up", "n_tokens", "n_known", "logs", "classes"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``) under a model of the ``training`` texts.

    Columns: ``n_tokens`` with the end; ``n_known``, those that the training texts hold;
    ``train_tokens``; ``base_score`` by single-word counts plus one; and ``score`` by the model. Null
    counts as an empty text, which is just an end. Without training texts every word is unknown.
    Ids may be null or repeated: a row's parts are summed by its id and text, and rows alike in both
    share the sum evenly.
    """
    spark = docs.sparkSession
    bounded(spark)
    shared_dir(spark)
    counts = word_counts(training).checkpoint()  # read several times below
    sizes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, types = int(sizes["n"].sum()), int(sizes["v"].sum())
    room = np.ones(CLASSES)
    room[sizes["class"].to_numpy(np.int64)] += sizes["n"] + sizes["v"]
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, held = 1 << 62, 0
    for r in by_count.toLocalIterator():  # the most frequent words that fit
        if held + r.words > MOST_HELD:
            break
        least, held = r.n, held + r.words
    head = counts.where(F.col("n") >= least).select("hash", "n").toPandas()
    hashes = head["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    logs = np.log10(head["n"].to_numpy(float) + 1)
    classes = train(class_pairs(training)) - np.log10(room)
    model = spark.sparkContext.broadcast(Model(classes.astype(np.float32).reshape(-1), np.append(hashes[order], np.uint64(0)),
                                               np.append(logs[order], 0).astype(np.float32)))
    parts = docs.select("doc_id", "text", F.md5("text").alias("text_key")).mapInArrow(
        lambda batches: _score_batches(model, batches),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key string, hash long, looked_up int, n_tokens long, n_known long, logs double, classes double")
    found = F.col("looked_up") * F.coalesce("n", F.lit(0))
    total = parts.join(counts.select("hash", "n"), "hash", "left").groupBy("doc_id", "text_key").agg(
        F.sum(1 - F.col("looked_up")).alias("rows"), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.sum((found > 0).cast("long"))).alias("n_known"),
        F.sum(F.col("logs") + F.log10(found + 1)).alias("logs"), F.sum("classes").alias("classes"))
    each = total.select("doc_id", F.explode(F.sequence(F.lit(1), "rows")), *((F.col(c) / F.col("rows")).cast(total.schema[c].dataType).alias(c)
                                                                            for c in ("n_tokens", "n_known", "logs", "classes")))
    return each.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
                        (F.col("logs") + F.col("classes")).alias("score"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the six sevenths of them that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
