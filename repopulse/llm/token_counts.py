"""Counting the tokens of texts under a unigram model, without building the tokens.

A batch's different new pre-tokens, sorted, are the depth-first order of a trie: the forward scores of a
prefix are computed once and stay while words share it. The number of tokens of each word's best
split is stored at its end and summed per text.
"""

from __future__ import annotations

import base64
import math
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from repopulse.llm.batches import add_columns, read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS_KEPT = 400_000


def unigram_scores(rank_file: str) -> dict[bytes, float]:
    """Log-probabilities, up to a constant, of a rank file's pieces by Zipf's law; single bytes rank last."""
    with open(rank_file, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    pieces.sort(key=lambda p: len(p) == 1)
    return {p: -math.log(i + 1) for i, p in enumerate(pieces)}


class TokenCounter(dict):
    """Pre-token to the number of tokens in its likeliest split; the fewest tokens among equals."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        super().__init__()
        self.ends: dict[bytes, float | None] = {}  # every ending of a piece; a score if it is a piece itself
        for piece in scores:
            for i in range(1, len(piece)):
                self.ends.setdefault(piece[i:], None)
        self.ends.update(scores)

    def add(self, words: set[str]) -> None:
        """Count the new ones among ``words``."""
        if len(self) + len(words) > MOST_WORDS_KEPT:
            self.clear()
        best, before, ends = [(0.0, 0)], b"", self.ends
        for raw, word in sorted((w.encode(), w) for w in words if w not in self):
            shared = len(os.path.commonprefix((before, raw)))
            del best[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                top = (-math.inf, 0)
                for start in range(end - 1, -1, -1):
                    score = ends.get(raw[start:end], math.inf)
                    if score == math.inf:
                        break  # no piece ends like this, however long
                    if score is not None:
                        top = max(top, (best[start][0] + score, best[start][1] - 1))
                best.append(top)
            self[word] = -best[-1][1]
            before = raw

    def totals(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each text, given as its pre-tokens; those of all texts are added together."""
        self.add(set().union(*texts))
        return [sum(map(self.__getitem__, words)) for words in texts]


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``n_pretokens`` of every whole text; both are 0 for null and empty texts."""
    scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(rank_file))
    split = regex.compile(PATTERN)

    def make(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if rank_file not in _counters:
            _counters[rank_file] = TokenCounter(scores.value)
        texts = [split.findall(text.as_py() or "") for text in batch["text"]]
        return {"n_tokens": pa.array(_counters[rank_file].totals(texts), pa.int64()), "n_pretokens": pa.array(map(len, texts), pa.int64())}

    return add_columns(docs, make, n_tokens="bigint", n_pretokens="bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, for budgets and sampling weights."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
