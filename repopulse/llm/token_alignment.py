"""Aligning the tokens that two tokenizers make of the same text.

Tokens are stretches of the text's bytes. Every token points to the farthest-right token of the
other kind that it overlaps, unless both end there. Doubling the pointers until they rest
leads each token to the last one of its group. The pointers are also all pairs of overlapping tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from repopulse.llm.batches import add_columns, bounded, read_table
from repopulse.llm.bpe import byte_letters
from repopulse.session import output_dir, shared_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1 << 20
MOST_PAIRS_BROADCAST = 1_000_000
STEPS = 16  # classes of link counts per power of two


class TokenSizes(NamedTuple):
    """The bytes of each token of ``a`` and of ``b``, by id."""

    a: np.ndarray
    b: np.ndarray


class Encoders:
    """The two tokenizers: ``a``, a byte-level BPE file, and ``b``, a sentence-piece model."""

    def __init__(self, a: str, b: bytes) -> None:
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        config = json.loads(a)
        special = {token["content"] for token in config["added_tokens"]}  # their strings in a text are plain text
        ranks = {bytes(map(byte_of.__getitem__, text)): i for text, i in config["model"]["vocab"].items() if text not in special}
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (len(ranks) + len(special))
        for text, i in ranks.items():
            self.a_bytes[i] = text
        self.b = SentencePieceProcessor(model_proto=b)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = TokenSizes(*(np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes)))

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both kinds; none for a text that ``b`` doesn't spell byte for byte, as ``a`` always does."""
        if not text:
            return [], []
        b, text = self.b.encode(text), " " + text
        return (self.a.encode_ordinary(text), b) if b"".join(map(self.b_bytes.__getitem__, b)) == text.encode() else ([], [])


_encoders: dict[int, Encoders] = {}


def _shared(files: Broadcast) -> Encoders:
    """The worker's tokenizers, built once."""
    key = hash(files.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoders(*files.value)
    return _encoders[key]


def read_files(a_file: str, b_file: str) -> tuple[str, bytes]:
    """The contents of a byte-level tokenizer file and a sentence-piece model."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return a.read(), b.read()


def token_sizes(files: tuple[str, bytes]) -> TokenSizes:
    return Encoders(*files).sizes


class Links(NamedTuple):
    """What each token points to; a ``b`` token that is the last of its group points to itself."""

    b_of_a: np.ndarray
    a_of_b: np.ndarray
    ends_group: np.ndarray


def link(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Links:
    """Pointers between the tokens of texts laid end to end, given their sizes in bytes."""
    a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_of_b = np.searchsorted(a_end, b_end)
    return Links(np.searchsorted(b_end, a_end), a_of_b, a_end[a_of_b] == b_end)


def group_tokens(links: Links) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each ``a`` token and each ``b`` token, counted from 0 in text order."""
    n = len(links.b_of_a)
    itself = np.arange(n, n + len(links.a_of_b))
    last = np.r_[links.b_of_a + n, np.where(links.ends_group, itself, links.a_of_b)]
    while not np.array_equal(further := last[last], last):
        last = further
    group = (np.cumsum(links.ends_group) - 1)[last - n]
    return group[:n], group[n:]


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each text's values as little-endian 32-bit integers; text i has those from ``starts[i]`` on."""
    packed, ends = values.astype("<u4").tobytes(), (4 * starts).tolist()
    return pa.array([packed[low:high] for low, high in zip(ends, ends[1:])], pa.binary())


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts, and how many each has."""
    return np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64), pc.binary_length(packed).to_numpy() // 4


def _align(encoders: Encoders, texts: pa.Array) -> list[pa.Array]:
    a, b = zip(*(encoders.encode(t.as_py()) for t in texts))
    a_starts, b_starts = (np.r_[0, np.cumsum(list(map(len, ids)))] for ids in (a, b))
    a_ids, b_ids = (np.concatenate([np.array(ids, np.int32) for ids in x]) for x in (a, b))
    if not len(a_ids):
        return [_pack(a_ids, a_starts)] * 4
    links = link(encoders.sizes.a[a_ids], encoders.sizes.b[b_ids])
    a_group, b_group = group_tokens(links)
    starts = np.r_[0, np.cumsum(links.ends_group)][b_starts]
    return [_pack(a_ids, a_starts), _pack(b_ids, b_starts), _pack(np.bincount(a_group), starts), _pack(np.bincount(b_group), starts)]


def align(docs: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """Add the token ids of both tokenizers, ``a_ids`` and ``b_ids``, and how many of each form each group, ``a_counts`` and ``b_counts``.

    All four are packed as little-endian unsigned 32-bit integers.
    A group ends wherever tokens of both kinds end. Texts are encoded with one space before them, without
    special tokens. Null and empty texts, and those that a tokenizer changes, have no tokens.
    Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return dict(zip(("a_ids", "b_ids", "a_counts", "b_counts"), _align(_shared(shared), batch["text"])))

    return add_columns(docs, make, CHUNK_BYTES, a_ids="binary", b_ids="binary", a_counts="binary", b_counts="binary")


def _linked_pairs(sizes: TokenSizes, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id pair (``a * 2**32 + b``) of the link from each ``a`` token and from each ``b`` token, and which of the latter are links."""
    a, b = (_unpack(batch[k])[0] for k in ("a_ids", "b_ids"))
    if not len(a):
        return a, b, np.zeros(0, bool)
    links = link(sizes.a[a], sizes.b[b])
    return (a << 32) | b[links.b_of_a], (a[links.a_of_b] << 32) | b, ~links.ends_group


def count_links(aligned: DataFrame, sizes: TokenSizes) -> DataFrame:
    """One row per pair of ids that overlap anywhere: ``pair`` (``a * 2**32 + b``), ``links``, and ``best``, whether no other pair of this ``b`` has more."""
    bounded(aligned.sparkSession)

    def run(batches):
        for batch in batches:
            of_a, of_b, real = _linked_pairs(sizes, batch)
            pairs, links = np.unique(np.r_[of_a, of_b[real]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

    counts = aligned.select("a_ids", "b_ids").mapInArrow(run, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))
    shared_dir(aligned.sparkSession)
    counts = counts.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)).checkpoint()
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))  # a row per vocabulary entry


def _frequent(pairs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The pairs with most links, ``MOST_PAIRS_BROADCAST`` at most, and the others if there are any."""
    size = F.floor(F.log2("links") * STEPS).cast("int")
    least, seen = 0, 0
    for row in sorted(pairs.groupBy(size.alias("size")).count().collect(), reverse=True):  # some hundred rows at any scale
        seen += row["count"]
        if seen > MOST_PAIRS_BROADCAST:
            least = row["size"] + 1
            return pairs.where(size >= least), pairs.where(size < least)
    return pairs, None


def _sums(values: np.ndarray, packed: pa.Array) -> np.ndarray:
    """The sum of each text's values, one per packed id."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(pc.binary_length(packed).to_numpy() // 4)]])


def describe(aligned: DataFrame, pairs: DataFrame, sizes: TokenSizes) -> DataFrame:
    """Add ``n_best``, a text's links whose pair is ``best``, ``count_sum``, the sum of its links' corpus-wide ``links``, and ``groups_sha256``.

    The last is a digest of the groups' token ids, empty without tokens. Workers look up the most frequent
    pairs in a table of bounded size; texts' links of rarer pairs are joined with the others.
    ``aligned`` must be a written table whose column ``row`` numbers its rows.
    """
    frequent, rare = _frequent(pairs)
    known = frequent.toArrow().sort_by("pair")
    end = {"pair": np.iinfo(np.int64).max, "links": 0, "best": False}  # so that every search ends at a row
    table = aligned.sparkSession.sparkContext.broadcast(tuple(np.append(known[k].to_numpy(), last) for k, last in end.items()))
    names: list[str] = []

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(table.value[0], wanted)
        return at, table.value[0][at] == wanted

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        of_a, of_b, real = _linked_pairs(sizes, batch)
        best, total = 0, 0
        for wanted, ids, linked in ((of_a, batch["a_ids"], True), (of_b, batch["b_ids"], real)):
            if len(wanted):
                at, found = find(wanted)
                found &= linked
                best, total = best + _sums(found & table.value[2][at].astype(bool), ids), total + _sums(found * table.value[1][at], ids)
        if not names:
            names.extend(f"{i}{end}" for ids, last in ((sizes.a, "|"), (sizes.b, ";")) for i in range(len(ids)) for end in (",", last))
        digests = [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spell_groups(batch, names, len(sizes.a))]
        none = np.zeros(len(batch), np.int64)
        return {"n_best": pa.array(none + best), "count_sum": pa.array(none + total), "groups_sha256": pa.array(digests, pa.string())}

    def others(batches):
        for batch in batches:
            of_a, of_b, real = _linked_pairs(sizes, batch)
            row = batch["row"].to_numpy()
            a_row, b_row = (np.repeat(row, pc.binary_length(batch[k]).to_numpy() // 4) for k in ("a_ids", "b_ids"))
            rows = np.r_[a_row, b_row[real]]
            wanted = np.r_[of_a, of_b[real]]
            if len(wanted):
                missing = ~find(wanted)[1]
                yield pa.RecordBatch.from_arrays([pa.array(rows[missing]), pa.array(wanted[missing])], ["row", "pair"])

    weighed = add_columns(aligned, make, n_best="bigint", count_sum="bigint", groups_sha256="string")
    if rare is None:
        return weighed
    more = (aligned.select("row", "a_ids", "b_ids").mapInArrow(others, "row bigint, pair bigint").join(rare, "pair")
            .groupBy("row").agg(F.count_if("best").alias("__best"), F.sum("links").alias("__sum")))
    return (weighed.join(more, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("__best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("__sum", F.lit(0))).drop("__best", "__sum"))


def spell_groups(batch: pa.RecordBatch, names: list[str], b_from: int) -> Iterator[str]:
    """Each text's groups as ``a,a|b;a|b,b``. ``names`` spells id i at 2i, and at 2i + 1 as the last of its kind in a group; ids of ``b`` follow from ``b_from``."""
    (a, a_sizes), (b, b_sizes), (a_counts, _), (b_counts, _) = (_unpack(batch[k]) for k in ("a_ids", "b_ids", "a_counts", "b_counts"))
    a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
    spelled = np.empty(len(a) + len(b), np.int64)
    a_codes, b_codes = 2 * a, 2 * (b + b_from)
    a_codes[a_ends - 1] += 1
    b_codes[b_ends - 1] += 1
    spelled[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = a_codes
    spelled[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = b_codes
    ends = np.cumsum(a_sizes + b_sizes).tolist()
    for low, high in zip([0, *ends], ends):
        yield "".join(map(names.__getitem__, spelled[low:high].tolist()))[:-1]


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match in every document, and how usual its matches are."""
    files = read_files(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    sizes = token_sizes(files)
    folder = output_dir(spark, "alignments", fresh=True)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    align(docs, files).drop("text").write.parquet(folder)
    aligned = spark.read.parquet(folder)
    weighed = describe(aligned, count_links(aligned, sizes), sizes)
    n_a, n_b, n_groups = (F.expr(f"octet_length({k}) div 4") for k in ("a_ids", "b_ids", "a_counts"))
    return weighed.select("doc_id", n_a.alias("n_a"), n_b.alias("n_b"), n_groups.alias("n_groups"), (n_a + n_b - n_groups).alias("n_links"),
                          "n_best", "count_sum", "groups_sha256")
