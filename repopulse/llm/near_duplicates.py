"""Linking near-duplicate documents: an exact Jaccard join on word shingles.

The global shingle order puts frequent shingles last. Two similar sets share one of their first
shingles, so documents meet by these, and stay candidates while the sizes of their fragments (the
parts into which ranges of shingle hashes cut a set) allow enough overlap. Large sets bring groups
together by chance, so groups are split once more by finer fragments, two to four shingles each.
What is left gets whole sets, and overlaps are counted fragment by fragment and summed per pair.
Groups are searched from document to document, so that a linked pair inside a group that is already
joined is never looked at. Equal sets are one candidate, and large groups are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, bounded, read_table, with_own_columns
from repopulse.llm.hashing import distinct, hash_words, mix, windows
from repopulse.operators.graph import connected_components, with_least
from repopulse.session import shared_dir

FRAGMENT_BITS = 7
FRAGMENTS = 1 << FRAGMENT_BITS
TO_FRAGMENT = np.uint64(64 - FRAGMENT_BITS)
#: Cells of shingle hashes whose frequencies are counted together.
CELL_BITS = 16
TO_CELL = np.uint64(64 - CELL_BITS)
#: Size of the table that tells most documents without candidates.
SLOTS = 1 << 22
#: Most documents, and most shingles, of a group that one tile takes from each of two blocks.
TILE_DOCS, TILE_SHINGLES = 1500, 2_000_000
#: The same where only the sizes of fragments are compared, which take at most half a byte a shingle.
TILE_SIZES = 8_000_000


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's different shingle hashes, sorted."""
    for _, w in hash_words(texts):
        hashes, bounds = windows(w.hashes, w.bounds, words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield distinct(hashes[a:b])


def _fragment_sizes(shingles: np.ndarray, bits: int = FRAGMENT_BITS) -> bytes:
    """The sizes of a set's ``2 ** bits`` fragments, a byte each; 255 stands for all from there on."""
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """A frequency class for every cell of shingle hashes, from counts over all documents.

    Cells hold many shingles, so the order is rough, but it is the same for all documents, which is
    all that a correct result needs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, w in hash_words(batch["text"]):
                seen += np.bincount((windows(w.hashes, w.bounds, words)[0] >> TO_CELL).astype(np.int64), minlength=1 << CELL_BITS)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["cell", "n"])

    counts = docs.select("text").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << CELL_BITS)
    n[counts["cell"].to_numpy(np.int64)] = counts["n"]
    return np.where(n > 1.25 * n.mean() + 20, 1 + np.log2(n / (n.mean() + 1) + 1), 0).astype(np.uint64)


def _enough(sizes: np.ndarray, own: int, percent: int) -> np.ndarray:
    """The overlap that sets of these sizes need with one of size ``own``."""
    return -(-percent * (sizes + own) // (100 + percent))


def possible_links(rows: list[tuple[int, bytes]], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which sets, each given by its size and the sizes of its fragments, may overlap enough.

    Sets may have different numbers of fragments, all powers of two. If one has twice as many as
    the other, its neighbouring fragments are taken together; further apart, only set sizes count.
    """
    sizes, widths = np.array([r[0] for r in rows]), np.array([len(r[1]) for r in rows])
    place, full, parts = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool), {}
    for width in np.unique(widths).tolist():
        who = np.flatnonzero(widths == width)
        place[who] = np.arange(len(who))
        parts[width, width] = own = np.frombuffer(b"".join(rows[i][1] for i in who), np.uint8).reshape(-1, width)
        parts[width, width // 2] = own[:, ::2].astype(np.uint16) + own[:, 1::2]
        full[who] = own.max(1) == 255  # cut off: no bound

    def linked(item: int, rest: np.ndarray) -> np.ndarray:
        need, most = _enough(sizes[rest], sizes[item], percent), np.minimum(sizes[rest], sizes[item])
        near, width = most >= need, int(widths[item])
        for other in (width // 2, width, width * 2):
            who = np.flatnonzero(near & (widths[rest] == other))
            if len(who):
                shared = min(width, other)
                most[who] = np.minimum(parts[width, shared][place[item]], parts[other, shared][place[rest[who]]]).sum(1, dtype=np.int64)
        return near & ((most >= need) | full[item] & full[rest])
    return linked


def search_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items, the first item of its component; ``linked`` says which of some items one item links to."""
    root, waiting = np.arange(n), np.ones(n, bool)
    for start in range(n):
        front = [start] if waiting[start] else []
        waiting[start] = False
        while front:
            rest = np.flatnonzero(waiting)
            if not len(rest):
                root[front] = start
                break
            item = front.pop()
            found = rest[linked(item, rest)]
            root[found], waiting[found] = start, False
            front += found.tolist()
    return root


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """The hashes' places in the order of the different ones, in half the memory of ``np.unique``."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    places = np.zeros(len(hashes), np.int32)
    np.cumsum(hashes[1:] != hashes[:-1], out=places[1:])
    out = np.empty_like(places)
    out[order] = places
    return out


def _tiles(members: DataFrame, blocks: Column) -> DataFrame:
    """Cut each group into ``blocks`` (rounded up) and deal it into tiles, so that any two members meet in one."""
    n = F.ceil(blocks).cast("int")
    own = F.pmod(F.xxhash64("row"), n).cast("int")
    return (members.withColumn("__other", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("__tile", F.least(own, "__other") * n + F.greatest(own, "__other")).drop("__other"))


def _links(tiles: DataFrame, group: str, make: Callable[[list[tuple]], Callable], *columns: str) -> DataFrame:
    """Search every tile; ``row`` and ``root`` of those that link to another. A repeated ``row`` counts once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in (group, "__tile", "row", *columns))))
        for _, members in groupby(rows, lambda r: r[:2]):
            members = list({m[2]: m for m in members}.values())
            if len(members) > 1:
                ids, values = np.array([m[2] for m in members], np.int64), [m[3:] for m in members]
                members.clear()
                root = search_links(len(ids), make(values))
                other = root != np.arange(len(ids))
                if other.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], ["row", "root"])

    keys = [group, "__tile"]
    return (tiles.select(*keys, "row", *columns).repartition(*keys).sortWithinPartitions(*keys, "row")
            .mapInArrow(run, "row long, root long").distinct())


def _text_key() -> Column:
    """Tells apart different texts that stand under the same ``doc_id``."""
    return F.xxhash64("text")


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of ``near_duplicates`` with each row's ``text_key``, and ``first`` for one row of each component.

    Rows are told apart by a number of their own, since a ``doc_id`` may stand in several.
    """
    spark = docs.sparkSession
    bounded(spark)
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", _text_key().alias("text_key"))
    order = spark.sparkContext.broadcast(frequency_classes(docs, words))

    def sketch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, keys, fragments, fine, first = [], [], [], [], []
        for s in _sets(batch["text"], words):
            sizes.append(len(s))
            keys.append(np.array([mix(s).sum(), mix(~s).sum()], np.uint64).tobytes())
            fragments.append(_fragment_sizes(s))
            bits = (len(s) // 4).bit_length()
            fine.append(_fragment_sizes(s, bits) if bits > FRAGMENT_BITS else None)
            ranked = (order.value[(s >> TO_CELL).astype(np.int64)] << np.uint64(58)) | (s >> np.uint64(6))
            take = len(s) + 1 - -(-percent * len(s) // 100) if len(s) else 0
            first.append(np.sort(np.partition(ranked, take - 1)[:take]).view(np.int64) if take else ranked.view(np.int64))
        return {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()), "fragments": pa.array(fragments, pa.binary()),
                "fine": pa.array(fine, pa.binary()), "first": pa.array(first, pa.list_(pa.int64()))}

    sketches = (add_columns(docs, sketch, n_shingles="bigint", set_key="binary", fragments="binary", fine="binary", first="array<bigint>")
                .drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint())
    same = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "row")).alias("least"))
            .select("set_key", "least", "least.row").checkpoint())
    single = sketches.join(same.select("row"), "row", "left_semi")  # one row for each different set

    at_shingle = Window.partitionBy("shingle")
    meets = (single.select("row", F.explode("first").alias("shingle"))
             .select("*", F.count("*").over(at_shingle).alias("n"), F.bit_xor(F.xxhash64("row")).over(at_shingle).alias("who"))
             .where("n > 1").checkpoint())
    once = meets.groupBy("n", "who").agg(F.min("shingle").alias("shingle")).select("shingle")  # the same documents needn't meet again
    candidates = meets.select("row", "shingle", "n").join(once, "shingle").join(sketches.select("row", "n_shingles", "fragments"), "row")

    def may_link(rows: list[tuple]) -> Callable:
        return possible_links(rows, percent)

    def families(links: DataFrame) -> DataFrame:
        """The groups that links make, each document with the ``weight`` of its group."""
        groups = connected_components(links, "row", "root").select(F.col("node").alias("row"), F.col("component").alias("family"))
        groups = groups.join(sketches.select("row", "doc_id", "text_key", "n_shingles"), "row").checkpoint()
        return groups.join(groups.groupBy("family").agg(F.sum(F.greatest("n_shingles", F.lit(4 * FRAGMENTS))).alias("weight")), "family")

    maybe = _links(_tiles(candidates, F.col("n") / TILE_DOCS), "shingle", may_link, "n_shingles", "fragments")
    sized = families(maybe).join(sketches.select("row", F.coalesce("fine", "fragments").alias("fragments")), "row")
    groups = families(_links(_tiles(sized, F.col("weight") / TILE_SIZES), "family", may_link, "n_shingles", "fragments")).checkpoint()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    taken = np.zeros(SLOTS, bool)
    taken[groups.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    wanted = spark.sparkContext.broadcast(taken)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.flatnonzero(wanted.value[batch["slot"].to_numpy()])
            once = np.unique(batch["row_key"].to_numpy()[at], return_index=True)[1]  # repeated rows
            yield batch.take(pa.array(at[np.sort(once)])).select(["doc_id", "text_key", "text"])

    texts = (docs.where("doc_id is not null").withColumns({"slot": slot, "row_key": F.xxhash64("doc_id", "text_key")})
             .mapInArrow(grouped, "doc_id long, text_key long, text string"))  # spares most texts the shuffle
    members = texts.join(groups, ["doc_id", "text_key"])

    def do_link(rows: list[tuple]) -> Callable:
        texts = pa.array([r[0] for r in rows], pa.string())
        rows.clear()  # the texts needn't stay in memory while their sets are compared
        sets = list(_sets(texts, words))
        del texts
        sizes = np.array([len(s) for s in sets])
        parts = np.stack([np.bincount((s >> TO_FRAGMENT).astype(np.int64), minlength=FRAGMENTS).astype(np.int32) for s in sets])
        flat = np.concatenate(sets)
        del sets
        flat = _numbered(flat)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        begins = (starts[:, None] + np.cumsum(parts, 1) - parts).astype(np.int32)  # of each fragment in each set
        own = np.zeros(flat.max() + 1, bool)

        def linked(item: int, rest: np.ndarray) -> np.ndarray:
            out = np.zeros(len(rest), bool)
            need = _enough(sizes[rest], sizes[item], percent)
            most = np.minimum(parts[item], parts[rest])
            open_ = np.flatnonzero(most.sum(1) >= need)
            mine = flat[starts[item]:starts[item] + sizes[item]]
            own[mine] = True
            best, step = most.sum(1), FRAGMENTS // 4
            for part in range(0, FRAGMENTS, step):  # neighbouring fragments together
                who = rest[open_]
                length = parts[who, part:part + step].sum(1)
                ends = np.cumsum(length)
                at = np.repeat(begins[who, part] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
                shared = np.concatenate([[0], np.cumsum(own[flat[at]])])
                best[open_] += shared[ends] - shared[ends - length] - most[open_, part:part + step].sum(1)
                open_ = open_[best[open_] >= need[open_]]  # the rest can't reach it any more
            own[mine] = False
            out[open_] = True
            return out
        return linked

    links = _links(_tiles(members, F.col("weight") / TILE_SHINGLES), "family", do_link, "text")
    components = connected_components(links, "row", "root").withColumnRenamed("node", "row")
    linked = components.join(same, "row").select(F.col("component").alias("u"), F.col("least").alias("v")).checkpoint()
    named = with_least(linked, linked.count()).select("v.row", F.col("least").alias("of_all"))
    joined = same.join(named, "row", "left").select("set_key", F.coalesce("of_all", "least").alias("least")).checkpoint()
    return sketches.select("doc_id", "text_key", "n_shingles", "set_key", "row").join(joined, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        (F.col("row") == F.coalesce("least.row", "row")).alias("first"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, integer; ``text``).

    Words stand between ASCII white space and are lower-cased in A-Z. Two documents link if their
    sets of ``words``-word shingles overlap by ``percent`` of their union or more; a component is
    all that links reach, and its id the smallest ``doc_id`` in it. A text of fewer words is one
    shingle; null, and texts without words, have none and link with nothing. Rows may be repeated,
    and different texts with the same ``doc_id`` are different documents.
    """
    return _components(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def drop_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component, of the smallest ``doc_id``, and no repeated rows; rows without an id stay."""
    rows = _components(docs.where(F.col("doc_id").isNotNull()), words, percent).groupBy("doc_id", "text_key").agg(
        F.max("first").alias("kept"), F.count("*").alias("n")).where(~F.col("kept") | (F.col("n") > 1)).checkpoint()
    keys = ["doc_id", "text_key"]
    repeated = rows.where("kept").select(*keys)

    def keep(own: DataFrame) -> DataFrame:
        keyed = own.withColumn("text_key", _text_key())
        out = keyed.join(rows, keys, "left_anti")
        return out if repeated.isEmpty() else out.unionByName(keyed.join(repeated, keys, "left_semi").dropDuplicates(keys))

    return with_own_columns(docs, ("doc_id", "text"), keep)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same: three-word shingles that overlap by nine tenths."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)
