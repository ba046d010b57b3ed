"""Finding and removing benchmark passages in training documents.

The hashes of all benchmark word windows are broadcast in blocks of bounded size; documents are
scanned once per block, and every hit is verified against the window's own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, read_table, with_own_columns
from repopulse.llm.hashing import PUNCTUATION, Words, hash_words, windows

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000
FILTER_BITS = 22
SPANS = "array<struct<start:int,end:int>>"


def _words(w: Words, first: int, size: int) -> bytes:
    """The lower-case words from ``first`` on, joined by spaces."""
    return b" ".join(w.data[a:b].tobytes().lower() for a, b in zip(w.starts[first:first + size], w.ends[first:first + size]))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per different window of the items: hash, length in words, words, ids of its items.

    Words are lower-cased in A-Z and separated by ASCII characters other than letters and digits.
    An item of fewer than ``size`` words is one window; one without words, or null, has none. A
    null id is listed as an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, w in hash_words(batch["text"], PUNCTUATION):
                hashes, bounds = windows(w.hashes, w.bounds, size)
                item = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                first = w.bounds[item] + np.arange(len(hashes)) - bounds[item]
                width = np.minimum(size, np.diff(w.bounds))[item]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(width.astype(np.int32)),
                     pa.array([_words(w, f, n) for f, n in zip(first, width)], pa.binary()), batch["item"].take(pa.array(at + item))],
                    ["hash", "width", "words", "item"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return (items.mapInArrow(run, "hash long, width int, words binary, item string")
            .groupBy("hash", "width", "words").agg(F.collect_set("item").alias("items")))


class WindowSet:
    """A block of benchmark windows, ready to be looked up: a bit table first, then the hashes themselves."""

    def __init__(self, rows: list) -> None:
        self.found: dict[int, dict[int, list]] = {}
        for r in rows:
            self.found.setdefault(r["width"], {}).setdefault(r["hash"] % 2**64, []).append((bytes(r["words"]), r["items"]))
        self.bits = {}
        for width, known in self.found.items():
            self.bits[width] = np.zeros(1 << FILTER_BITS, bool)
            self.bits[width][np.fromiter(known, np.uint64, len(known)) >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, w: Words) -> Iterator[tuple[int, int, int, list]]:
        """Every occurrence: text, first word, word behind the last, items."""
        for width, known in self.found.items():
            hashes, bounds = windows(w.hashes, w.bounds, width)
            for at in np.flatnonzero(self.bits[width].take(hashes >> np.uint64(64 - FILTER_BITS))):
                for words, items in known.get(int(hashes[at]), ()):
                    text = int(np.searchsorted(bounds, at, "right")) - 1
                    first = int(w.bounds[text] + at - bounds[text])
                    if _words(w, first, width) == words:
                        yield text, first, first + width, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, cut: bool = False) -> DataFrame:
    """Add what each text shares with the benchmark's windows.

    New columns (existing ones of these names are replaced): ``n_words``; ``n_hit``, the words
    inside any occurrence of a window; ``hit_items``, the sorted ids of the items concerned; and
    ``hit_spans``, the byte ranges of runs of hit words. Null and empty texts have no words. An
    empty benchmark hits nothing. With ``cut``, a line break takes the place of each run in ``text``.
    """
    spark = docs.sparkSession
    found = benchmark_windows(benchmark, size)
    blocks = max(1, -(-found.count() // BLOCK_WINDOWS))
    out = docs.withColumn("hit_spans", F.array().cast(SPANS)).withColumn("hit_items", F.array().cast("array<string>"))
    for block in range(blocks):  # each block is bounded, and so is what a worker holds at a time
        known = spark.sparkContext.broadcast(found.where(F.pmod("hash", F.lit(blocks)) == block).collect())
        out = _scan(out, known, cut and block == blocks - 1)
    return out


def _without(text: str | None, spans: list[dict]) -> str | None:
    """The text with a line break instead of each byte range."""
    if not spans:
        return text
    raw, ends = text.encode(), [0, *(s["end"] for s in spans)]
    return b"\n".join(raw[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(raw)])).decode()


def _scan(docs: DataFrame, known: Broadcast, cut: bool) -> DataFrame:
    """Add one block's hits to those found so far; ``cut`` them out in the same pass, which spares a second worker."""
    built: list[WindowSet] = []

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not built:
            built.append(WindowSet(known.value))
        n_words, n_hit = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        spans, items = batch["hit_spans"].to_pylist(), batch["hit_items"].to_pylist()
        for at, w in hash_words(batch["text"], PUNCTUATION):
            n_words[at:at + len(w.bounds) - 1] = np.diff(w.bounds)
            offsets = w.offsets
            cover = np.zeros(len(w.hashes) + 1, np.int64)
            touched = set()
            for text, first, end, of in built[0].hits(w):
                cover[first] += 1
                cover[end] -= 1
                items[at + text] = sorted({*items[at + text], *of})
                touched.add(text)
            hit = np.cumsum(cover[:-1]) > 0
            for i in np.flatnonzero([len(x) > 0 for x in spans[at:at + len(w.bounds) - 1]]):  # from earlier blocks
                touched.add(int(i))
                for span in spans[at + i]:
                    begin = offsets[i]
                    hit |= (w.starts >= begin + span["start"]) & (w.ends <= begin + span["end"])
            for text in touched:
                a, b = w.bounds[text], w.bounds[text + 1]
                own = np.concatenate([[False], hit[a:b], [False]])
                edges = np.flatnonzero(own[1:] != own[:-1])
                n_hit[at + text] = hit[a:b].sum()
                spans[at + text] = [{"start": int(w.starts[a + i] - offsets[text]), "end": int(w.ends[a + j - 1] - offsets[text])}
                                    for i, j in zip(edges[::2], edges[1::2])]
        made = {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit), "hit_items": pa.array(items, pa.list_(pa.string())),
                "hit_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))}
        if cut:
            made["text"] = pa.array([_without(text.as_py(), own) for text, own in zip(batch["text"], spans)], pa.string())
        return made

    text = {"text": "string"} if cut else {}
    return add_columns(docs, make, n_words="bigint", n_hit="bigint", hit_items="array<string>", hit_spans=SPANS, **text)


def remove_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, most: float = 0.5) -> DataFrame:
    """Cut the hit passages out of the texts; documents with more than ``most`` of their words hit go.

    A line break takes a passage's place. The columns stay as they are, ``n_chars`` included if
    there is one: it is counted anew. Texts without hits are left alone.
    """
    def clean(own: DataFrame) -> DataFrame:
        left = find_contamination(own, benchmark, size, cut=True).where(F.col("n_hit") <= most * F.col("n_words"))
        if "n_chars" not in docs.columns:
            return left
        n_chars = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))

    return with_own_columns(docs, ("text", "n_chars"), clean)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words lie in such passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
