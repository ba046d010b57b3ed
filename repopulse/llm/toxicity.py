"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton in folded text.

Folding maps look-alike letters, accents and digits to plain letters. A text's score is the weight
of its matches, normalised by length. The lexicon's word stems are chosen from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, bounded, read_table
from repopulse.llm.labels import fold, labelled

#: Insults that count in any case, with the weight of each.
BASE_LEXICON = {"idiot": 8.0, "moron": 8.0, "imbecile": 8.0, "scumbag": 8.0, "worthless": 6.0, "pathetic": 6.0, "disgusting": 6.0, "stupid": 6.0}
#: Harmless phrases, unless others are given; no match inside them counts.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pond scum", "soap scum")
#: Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕһԁɡɩαεικνορτυχ0134578@$", "abekmhopctyxijshdgiaeiknoptuxoieastbas"))
#: Beginnings of words that can be learned; shorter words are learned whole.
STEM_LENGTHS = range(4, 9)
SAMPLE_ROWS = 20_000
#: Stems weighed at most; if a sample has more, those in the fewest toxic documents are left out.
MOST_CANDIDATES = 100_000


class Folding(dict):
    """For ``str.translate``: what each character becomes. Those not listed stay if they are letters, else they end a word."""

    def __missing__(self, c: int) -> str:
        self[c] = chr(c) if unicodedata.category(chr(c))[0] in "LM" else " "
        return self[c]


def folding() -> Folding:
    """Accented Latin letters and look-alikes become plain letters; accents of their own and invisible characters vanish."""
    table = {}
    for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        plain = unicodedata.normalize("NFKD", chr(c))[0].lower()
        if plain.isascii() and plain.isalpha():
            table[c] = plain
    invisible = (0xAD, *range(0x300, 0x370), *range(0x200B, 0x2010), 0x2060, *range(0xFE00, 0xFE10), 0xFEFF)
    return Folding(table | {ord(k): v for k, v in LOOK_ALIKES.items()} | dict.fromkeys(invisible))


FOLDING = folding()


def fold_text(text: str) -> str:
    """The text's folded words, one space before each and one at the end."""
    return f" {' '.join(text.lower().translate(FOLDING).split())} "


def _stems(word: str) -> list[str]:
    """What can be learned of a word; a space ends a stem that is a whole word."""
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n] or [f"{word} "]


def learn_lexicon(sample: DataFrame, most: int = MOST_CANDIDATES) -> dict[str, float]:
    """Stems that tell toxic documents apart, with their log-odds as weights, besides the base lexicon.

    ``sample`` is bounded (``text``, ``label``). Stems that are far more frequent in toxic documents
    are candidates. Taken are those that precede so many different words there that it can't be
    chance, which leaves out words that merely stand in copies of one toxic document; and then,
    again and again, the stem that explains the most toxic documents not yet explained, until none
    explains a five-hundredth of them. ``most`` bounds the candidates.
    """
    bounded(sample.sparkSession)
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return dict(BASE_LEXICON)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                seen[label].update({s for w in set(fold_text(text).split()) for s in _stems(w)})
            for label, found in enumerate(seen):
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array([label * n for n in found.values()], pa.int64()),
                                                  pa.array([(1 - label) * n for n in found.values()], pa.int64())], ["stem", "toxic", "clean"])

    own = sample.select("text", F.col("label").cast("int"))
    odds = F.log((F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean))
    counts = (own.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= 2) & (F.col("clean") * toxic <= 0.05 * F.col("toxic") * clean)).withColumn("weight", odds))
    weights = {r.stem: r.weight for r in counts.orderBy(F.desc("toxic"), "stem").limit(most).collect()}
    known = sample.sparkSession.sparkContext.broadcast(weights)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                words = fold_text(text).split()
                found.append(dict((s, after) for w, after in zip(words, [*words[1:], ""]) for s in _stems(w) if s in known.value))
            yield pa.RecordBatch.from_arrays([pa.array([list(x) for x in found], pa.list_(pa.string())),
                                              pa.array([list(x.values()) for x in found], pa.list_(pa.string()))], ["stems", "next"])

    toxic_docs = own.where("label = 1").select("text").mapInArrow(candidates, "stems array<string>, next array<string>").collect()
    followed: dict[str, set[str]] = {}
    for r in toxic_docs:
        for stem, after in zip(r.stems, r.next):
            followed.setdefault(stem, set()).add(after)
    enough = math.log(100 * max(len(weights), 1)) / math.log((toxic + clean) / toxic)
    docs_with = Counter(s for r in toxic_docs for s in r.stems)
    lexicon = dict(BASE_LEXICON)
    for stem in sorted((s for s, after in followed.items() if len(after) >= enough), key=len):
        longer = max((docs_with[s] for s in followed if len(s) > len(stem) and s.startswith(stem)), default=0)
        if longer < 0.9 * docs_with[stem] and not any(stem.startswith(s) for s in lexicon):  # else the longer or shorter one will do
            lexicon[stem] = weights[stem]
    open_docs = [r.stems for r in toxic_docs if not any(s in lexicon for s in r.stems)]
    while open_docs:
        gain = Counter(s for stems in open_docs for s in stems)
        best = max(gain, key=lambda s: (gain[s], len(s), s), default="")
        if gain[best] < max(2, toxic / 500):
            break
        lexicon[best] = weights[best]
        open_docs = [stems for stems in open_docs if best not in stems]
    return lexicon


def automaton(lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds stems at the beginnings of words, and whole phrases, with the places where a phrase's words begin."""
    machine = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        machine.add_word(f" {stem}", (len(stem), weight, ()))
    for phrase in map(fold_text, exceptions):
        machine.add_word(phrase, (len(phrase) - 1, None, [i for i, c in enumerate(phrase[:-1]) if c == " "]))
    machine.make_automaton()
    return machine


def match_weight(machine: ahocorasick.Automaton, text: str) -> float:
    """Weight of the matches outside exception phrases over a slowly growing function of the length in words.

    Of stems that begin at the same word, the heaviest counts.
    """
    folded, found, safe = fold_text(text), {}, set()
    for end, (length, weight, words) in machine.iter(folded):
        start = end - length
        if weight is None:
            safe.update(start + i for i in words)
        else:
            found[start] = max(found.get(start, 0.0), weight)
    total = sum(w for start, w in found.items() if start not in safe)
    return total / (1 + math.log1p(folded.count(" ") / 500)) if total else 0.0


def add_weight(docs: DataFrame, lexicon: dict[str, float], into: str = "weight", exceptions: Iterable[str] = EXCEPTIONS) -> DataFrame:
    """Add every whole text's normalised match weight; it is 0 for null and empty texts."""
    known = docs.sparkSession.sparkContext.broadcast((lexicon, tuple(exceptions)))
    machines: list[ahocorasick.Automaton] = []

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not machines:
            machines.append(automaton(*known.value))
        return {into: pa.array([match_weight(machines[0], t.as_py() or "") for t in batch["text"]], pa.float64())}

    return add_columns(docs, make, **{into: "double"})


def threshold(sample: DataFrame, lexicon: dict[str, float], exceptions: Iterable[str] = EXCEPTIONS) -> float:
    """The weight that best parts the sample's toxic documents from the others, a third into the gap."""
    rows = np.array([(r.weight, r.label) for r in add_weight(sample, lexicon, exceptions=exceptions).select("weight", "label").collect()]).reshape(-1, 2)
    if not len(rows) or len(set(rows[:, 1])) < 2:
        return 1.0
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    right = np.cumsum(rows[:, 1] == 0) + (rows[:, 1] == 1).sum() - np.cumsum(rows[:, 1] == 1)  # if the cut follows this row
    cuts = np.flatnonzero(np.diff(rows[:, 0]) > 0)
    best = cuts[right[cuts].argmax()] if len(cuts) else 0
    low, high = rows[[best, min(best + 1, len(rows) - 1)], 0]
    return max(float(low + (high - low) / 3), 0.05)


def learn(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = EXCEPTIONS) -> tuple[dict[str, float], float]:
    """Lexicon and threshold from about ``SAMPLE_ROWS`` labelled documents (column ``toxic``)."""
    sample = labelled(docs, labels, "toxic", SAMPLE_ROWS).select("text", "label")
    lexicon = learn_lexicon(sample)
    return lexicon, threshold(sample, lexicon, exceptions)


def score(docs: DataFrame, lexicon: dict[str, float], middle: float, into: str = "score", exceptions: Iterable[str] = EXCEPTIONS) -> DataFrame:
    """Add a score from 0 to 1; it is 0.5 where the normalised weight equals ``middle``."""
    return add_weight(docs, lexicon, "__weight", exceptions).withColumn(into, F.col("__weight") / (F.col("__weight") + middle)).drop("__weight")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a lexicon that never saw the fifth of the labels held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    lexicon, middle = learn(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score(docs, lexicon, middle).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
