"""Periodic runs of words: stretches that repeat one phrase at least four times.

The word ids of a batch of texts are compressed into a grammar by replacing frequent pairs
(Re-Pair), until one symbol stands for each text. Every run crosses the middle of the smallest
symbol that holds it, so it's enough to look there, once per symbol however often it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
CHUNK_BYTES = 1 << 20
MOST_CANDIDATES = 2_000_000
RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
MIXER = np.uint64(0x9E3779B97F4A7C15)


class Grammar(NamedTuple):
    """Symbols of at least ``LEAST_WORDS`` words: where each first stands, and all places where one stands."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    used_symbol: np.ndarray
    used_at: np.ndarray


def compress(words: np.ndarray, text_of: np.ndarray) -> Grammar:
    """A grammar of the word ids; ``text_of`` numbers the text of each word, which no symbol leaves.

    Each round replaces, at every place, the pair that is more frequent than the pairs it overlaps. Pairs whose
    counts have the same power of two rank by hash, so the rounds stay few and the symbols balanced.
    """
    symbols, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    names, rules, uses, kept = int(words.max(initial=0)) + 1, [], [], 0
    while len(symbols) > 1:
        inside = text_of[:-1] == text_of[1:]
        if not inside.any():
            break
        pairs = np.where(inside, symbols[:-1] * names + symbols[1:], -1)
        _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        level = np.frexp(counts.astype(np.float64))[1].astype(np.uint64)[which]
        rank = np.where(inside, (level << np.uint64(57)) | ((pairs.astype(np.uint64) * MIXER) >> np.uint64(7)), np.uint64(0))
        # Equal neighbours, as in "a a a a", form one block, of which every other pair is taken.
        first = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        top = np.r_[np.uint64(0), rank[first], np.uint64(0)]
        wins = (top[1:-1] > top[:-2]) & (top[1:-1] > top[2:])
        block = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rank)]))
        left = np.flatnonzero(wins[block] & ((np.arange(len(rank)) - first[block]) % 2 == 0))
        _, earliest, name = np.unique(pairs[left], return_index=True, return_inverse=True)
        whole = size[left] + size[left + 1]
        long = whole[earliest] >= LEAST_WORDS
        place = left[earliest][long]
        rules.append((at[place], at[place + 1], at[place] + whole[earliest][long]))
        used = long[name]
        uses.append(((np.cumsum(long) - 1 + kept)[name[used]], at[left[used]]))
        kept += int(long.sum())
        symbols[left], size[left] = names + name, whole
        names += len(earliest)
        stays = np.ones(len(symbols), bool)
        stays[left + 1] = False
        symbols, at, size, text_of = symbols[stays], at[stays], size[stays], text_of[stays]
    empty = np.empty(0, np.int64)
    return Grammar(*(np.concatenate([empty, *x]) for x in (zip(*rules) if rules else [()] * 3)), *(np.concatenate([empty, *x]) for x in (zip(*uses) if uses else [()] * 2)))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``starts[i]`` to ``starts[i] + counts[i] - 1``, and the range ``i`` of each."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return starts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner], owner


class Squares:
    """Finds phrases that stand twice in a row at given places."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.size = n
        _, pair = np.unique(words[:-1].astype(np.int64) * (int(words.max(initial=0)) + 1) + words[1:], return_inverse=True)
        self.key = pair * (n + 1) + np.arange(n - 1)  # by pair of words, then by place
        self.sorted = np.sort(self.key)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * MIXER
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, MIXER)])
        self.sums = np.r_[np.uint64(0), np.cumsum((mixed ^ (mixed >> np.uint64(29))) * self.powers[:-1])]

    def beside(self, middle: np.ndarray, room: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index into ``middle``, period) of likely squares that begin (side 1) or end (-1) there, within ``room`` words."""
        index = np.flatnonzero(room >= LEAST_WORDS // 2)
        key = self.key[middle[index] - (0 if side > 0 else 2)]
        near, far = np.searchsorted(self.sorted, key), np.searchsorted(self.sorted, key + side * (room[index] // 2), "right" if side > 0 else "left")
        lowest, counts = (near + 1, far - near - 1) if side > 0 else (far, near - far)
        # Half the room never leads out of the text, so only equal pairs are in reach.
        found = []
        ends = np.cumsum(counts)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, int(ends[-1]) if len(ends) else 0, MOST_CANDIDATES), "right"))
        for low, high in zip(cuts, [*cuts[1:], len(index)]):
            other, owner = _ranges(lowest[low:high], counts[low:high])
            owner += low
            period = np.abs(self.sorted[other] - key[owner])
            begin = middle[index[owner]] - (0 if side > 0 else 2 * period)
            once = self.sums[begin + period] - self.sums[begin]
            again = self.sums[begin + 2 * period] - self.sums[begin + period]
            same = once * self.powers[period] == again
            found.append((index[owner[same]], period[same]))
        empty = np.empty(0, np.int64)
        return tuple(np.concatenate([empty, *x]) for x in (zip(*found) if found else [()] * 2))


def _alike(words: np.ndarray, place: int, period: int, step: int, most: int) -> int:
    """How many words from ``place`` on, going by ``step``, equal the word ``period`` later; ``most`` at most."""
    done, width = 0, 64
    while done < most:
        width = min(width, most - done)
        low = place + done if step > 0 else place - done - width + 1
        differ = np.flatnonzero(words[low:low + width] != words[low + period:low + period + width])
        if len(differ):
            return done + int(differ[0] if step > 0 else width - 1 - differ[-1])
        done, width = done + width, width * 4
    return done


def _crossing(words: np.ndarray, grammar: Grammar) -> np.ndarray:
    """Runs across the middle of each symbol, cut off at its ends: rows (symbol, start within it, length, period)."""
    squares, rows = Squares(words), []
    for side, room in ((1, grammar.end - grammar.middle), (-1, grammar.middle - grammar.start)):
        symbol, period = squares.beside(grammar.middle, room, side)
        order = np.lexsort((period, symbol))
        last, covered = -1, 0
        for s, p in zip(symbol[order].tolist(), period[order].tolist()):
            if s != last:
                last, covered = s, 0
            if 2 * p <= covered:
                continue  # several times a shorter period
            start, middle, end = int(grammar.start[s]), int(grammar.middle[s]), int(grammar.end[s])
            begin = middle if side > 0 else middle - 2 * p
            after = begin + p + _alike(words, begin, p, 1, end - p - begin)
            if after < begin + 2 * p:
                continue  # the sums were equal, the words are not
            before = begin - _alike(words, begin - 1, p, -1, begin - start)
            covered = after - middle if side > 0 else middle - before
            if after - before >= max(LEAST_WORDS, LEAST_REPEATS * p):
                rows.append((s, before - start, after - before, p))
    return np.array(rows, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """All runs of the texts: rows (start among all words, length, smallest period), by start, then period."""
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    grammar = compress(words, text_of)
    found = _crossing(words, grammar)
    found = found[np.argsort(found[:, 0], kind="stable")]
    low = np.searchsorted(found[:, 0], grammar.used_symbol)
    each, use = _ranges(low, np.searchsorted(found[:, 0], grammar.used_symbol, "right") - low)
    start, length, period = grammar.used_at[use] + found[each, 1], found[each, 2], found[each, 3]
    # A part of a run, seen in a smaller symbol, lies within the whole run, which has the same period.
    order = np.lexsort((-length, start, period))
    start, length, period = start[order], length[order], period[order]
    reach = start + length + period * (len(words) + 1)
    whole = reach > np.r_[-1, np.maximum.accumulate(reach)[:-1]]
    runs = np.stack([start[whole], length[whole], period[whole]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without repetitions."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text_of = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, text_of = words.filter(real), text_of.filter(real).to_numpy()
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
    runs = find_runs(words.dictionary_encode().indices.to_numpy(), text_of)
    of_text = np.searchsorted(offsets, runs[:, 0], "right") - 1
    structs = pa.StructArray.from_arrays([pa.array(runs[:, 0] - offsets[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(len(texts) + 1)), pa.int32()), structs)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    keeps = np.cumsum(depth[:-1]) == 0
    kept = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(keeps)][offsets], pa.int32()), words.filter(pa.array(keeps)))
    return lists, pc.binary_join(kept, " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed``, the text whose runs are cut to their first period.

    Words are stretches without ASCII white space, numbered from 0. A run is a stretch of at least six words and
    four times its smallest period that can't be extended. Runs may overlap; a word goes if any run
    repeats it. Kept words are joined by one space. Null and empty texts have no runs and an empty
    ``collapsed``. Existing columns of these names are replaced.
    """
    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        runs, collapsed = zip(*map(_collapse, slices(batch["text"], CHUNK_BYTES)))
        return {"runs": pa.concat_arrays(runs), "collapsed": pa.concat_arrays(collapsed)}

    return add_columns(docs, make, runs=RUNS_TYPE, collapsed="string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.reduce("runs", none, lambda top, run: F.when(top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
