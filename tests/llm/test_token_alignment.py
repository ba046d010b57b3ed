"""Aligned tokens of two tokenizers against a comparison of all their byte ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm import token_alignment
from repopulse.llm.token_alignment import Encoders

# Made-up texts: null, empty, spaces, marks that only one tokenizer keeps, special tokens spelled out, and equal rows.
TEXTS = [None, "", " ", "  two  spaces ", "the cat's hat", "the cat's hat", "naïve 🙂 №5 ͸ ﬁ", "line\n\tnext\r\n", "a▁b", "<|endoftext|> <s> <unk>",
         "x" * 30_000, "don't stop 12345 " * 40, "\x00 nul", "Grüße, Welt!"]


@pytest.fixture(scope="module")
def files():
    return token_alignment.read_files(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")))


@pytest.fixture(scope="module")
def encoders(files):
    return Encoders(*files)


@pytest.fixture(scope="module")
def aligned(spark, files, tmp_path_factory):
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids string, row long")
    path = str(tmp_path_factory.mktemp("aligned") / "table")
    token_alignment.align(docs, files).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def library(files):
    found = Tokenizer.from_str(files[0])
    found.encode_special_tokens = True
    return found


def whole_text_ids(encoders, library, text):
    """Both tokenizers on the whole text at once."""
    if not text:
        return [], []
    a, b = library.encode(" " + text, add_special_tokens=False).ids, encoders.b.encode(text)
    spelled = [b"".join(known[i] for i in ids) for known, ids in ((encoders.a_bytes, a), (encoders.b_bytes, b))]
    return (a, b) if spelled == [(" " + text).encode()] * 2 else ([], [])


def ranges(ids, spelled):
    at, found = 0, []
    for i in ids:
        found.append((at, at := at + len(spelled[i]), i))
    return found


def test_groups_and_links_equal_the_overlaps_of_byte_ranges(aligned, files, encoders, library, monkeypatch):
    links, groups, sizes = {}, {}, token_alignment.token_sizes(files)
    for n, text in enumerate(TEXTS):
        a, b = (ranges(ids, known) for ids, known in zip(whole_text_ids(encoders, library, text), (encoders.a_bytes, encoders.b_bytes)))
        links[n] = [(x, y) for low, high, x in a for l, h, y in b if l < high and low < h] if len(a) < 1000 else []
        cuts = sorted({h for _, h, _ in a} & {h for _, h, _ in b})
        groups[n] = [[sum(low < h <= high for _, h, _ in side) for low, high in zip([0, *cuts], cuts)] for side in (a, b)]
    rows = {r.doc_id: {k: np.frombuffer(r[k], "<u4").tolist() for k in ("a_ids", "b_ids", "a_counts", "b_counts")} for r in aligned.collect()}
    for n, text in enumerate(TEXTS):
        assert (rows[n]["a_ids"], rows[n]["b_ids"]) == whole_text_ids(encoders, library, text), n
        assert [rows[n]["a_counts"], rows[n]["b_counts"]] == groups[n], n
    assert not rows[8]["a_ids"] and rows[9]["a_ids"]

    short = aligned.where(F.octet_length("a_ids") < 4000)
    total = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (_, b), n in total.items():
        most[b] = max(most.get(b, 0), n)
    pairs = token_alignment.count_links(short, sizes)
    assert {(r.pair >> 32, r.pair % 2**32): (r.links, r.best) for r in pairs.collect()} == {p: (n, n == most[p[1]]) for p, n in total.items()}
    for room in (1_000_000, 20, 0):  # rarer pairs than the workers hold are joined
        monkeypatch.setattr(token_alignment, "MOST_PAIRS_BROADCAST", room)
        for r in token_alignment.describe(short, pairs, sizes).collect():
            assert (r.n_best, r.count_sum) == (sum(total[p] == most[p[1]] for p in links[r.doc_id]), sum(total[p] for p in links[r.doc_id])), (room, r.doc_id)


def test_any_characters_are_encoded_as_the_tokenizer_file_says(encoders, library):
    rng = random.Random(2)
    drawn = [chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x10FFFF), 32, 32, 97, 97, 98, 50, 33, 9])) for _ in range(60_000)]
    for i in range(0, len(drawn), 20):
        text = "".join(drawn[i:i + 20])
        assert encoders.encode(text) == whole_text_ids(encoders, library, text), text


def test_empty_table(aligned, files):
    none, sizes = aligned.limit(0), token_alignment.token_sizes(files)
    assert token_alignment.describe(none, token_alignment.count_links(none, sizes), sizes).count() == 0
