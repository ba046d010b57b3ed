"""Byte-pair encoding of texts with a published tokenizer file, and decoding of token ids.

The merges of a word come off a priority queue of merge ranks over a doubly linked symbol list;
entries whose symbols have changed meanwhile are skipped. Each worker keeps the words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.batches import add_columns, read_table

#: A worker keeps so many words of at most so many letters.
MOST_WORDS_KEPT, LONGEST_KEPT = 100_000, 64
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Word (lower-case text without white space) to its token ids, packed as little-endian 32-bit integers."""

    def __init__(self, model: dict) -> None:
        super().__init__()
        self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[self.vocabulary[left], self.vocabulary[right]] = rank, self.vocabulary[left + right]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.encode(word), "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= MOST_WORDS_KEPT:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, word: str) -> list[int]:
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.suffix
        symbols: list[int | None] = [self.vocabulary[x] for x in letters]
        whole = len(symbols)
        before, after = list(range(-1, whole - 1)), list(range(1, whole + 1))
        merges, queue = self.merges, []
        for i in range(whole - 1):
            if (found := merges.get((symbols[i], symbols[i + 1]))) is not None:
                queue.append((found[0], i, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, i, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] is None or j >= whole or (now := merges.get((symbols[i], symbols[j]))) is None or now[0] != rank:
                continue  # one of the two has gone into another symbol
            symbols[i], symbols[j] = merged, None
            after[i] = after[j]
            if after[i] < whole:
                before[after[i]] = i
                if (found := merges.get((merged, symbols[after[i]]))) is not None:
                    heapq.heappush(queue, (found[0], i, found[1]))
            if before[i] >= 0 and (found := merges.get((symbols[before[i]], merged))) is not None:
                heapq.heappush(queue, (found[0], before[i], found[1]))
        return [s for s in symbols if s is not None]


class Tokenizer:
    """A tokenizer file of lower-cased words with word-end marks and no decoder of its own."""

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        split, spelled = config["pre_tokenizer"]["pretokenizers"]
        kinds = [x["type"] for x in config["normalizer"]["normalizers"]]
        if kinds != NORMALIZERS or config["decoder"] or spelled["type"] != "ByteLevel" or config["model"]["type"] != "BPE":
            raise ValueError("the tokenizer file must hold BPE over lower-cased words, without a decoder")
        self.words = WordEncoder(config["model"])
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max(*config["model"]["vocab"].values(), *self.special.values()) + 1
        self.strings = [""] * size
        for text, i in {**config["model"]["vocab"], **self.special}.items():
            self.strings[i] = text

    def encode(self, text: str) -> bytes:
        parts = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
        return b"".join(np.array(self.special[p], "<u4").tobytes() if p in self.special else self._encode_plain(p) for p in parts)

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # a final sigma is not told apart
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_tokenizers: dict[int, Tokenizer] = {}


def _shared(content) -> Tokenizer:
    """The worker's tokenizer for a broadcast file, with the words it has met in earlier tasks."""
    key = hash(content.value)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = Tokenizer(content.value)
    return _tokenizers[key]


def _file(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, the whole text's ids packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Special tokens are recognised where a text spells them; none are added. Null counts as empty,
    which has no tokens. Existing columns of these names are replaced.
    """
    content = _file(docs, tokenizer_file)

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokenizer = _shared(content)
        ids = [tokenizer.encode(t.as_py() or "") for t in batch["text"]]  # one text at a time is a Python string
        return {"token_ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}

    return add_columns(docs, make, token_ids="binary", n_tokens="bigint")


def decode(tokens: DataFrame, tokenizer_file: str, into: str = "decoded") -> DataFrame:
    """Add the text of packed ``token_ids``: their vocabulary strings, joined by spaces. Null gives an empty text."""
    content = _file(tokens, tokenizer_file)

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tokenizer = _shared(content)
        return {into: pa.array([tokenizer.decode(x.as_py() or b"") for x in batch["token_ids"]], pa.string())}

    return add_columns(tokens, make, **{into: "string"})


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; the result holds digests of both."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, default_tokenizer()).drop("text"), default_tokenizer())
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
