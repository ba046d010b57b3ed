"""Chat conversations as training text: turn-aligned windows within a token budget.

A window holds the system turn, some turns repeated from before as context, and new turns. Only the
texts of new assistant turns are learned, so each of them is learned once. The control strings
that mark turns cannot occur inside a formatted text, and the escaping is undone by ``parse``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.batches import bounded

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE, SYSTEM_ROLE = "assistant", "system"
HEAD = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.DOTALL)
BUDGET = 2048
MOST_REPEATED = 512
#: Turn numbers a segment spans, and how many before it are repeated as its context. Segments of one conversation are formatted apart.
SEGMENT, CONTEXT = 1024, 16
#: Tokens that marking a turn costs.
MARKUP = 4
WINDOWS = ("conv_id long, segment long, window int, text string, n_tokens long, n_repeated int, "
           "loss_spans array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    """Break ``##`` and ``</`` by a backslash, and double backslashes."""
    return re.sub(r"#(?=#)|<(?=/)", r"\g<0>\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _format(turns: list[tuple[str, str]], first_new: int) -> tuple[str, list[dict]]:
    parts, spans, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        head, body = f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if i >= first_new and role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    out, at = [], 0
    while at < len(text):
        head = HEAD.match(text, at)
        end = text.index(CLOSE, head.end())
        out.append((unescape(head[1]), unescape(text[head.end():end])))
        at = end + len(CLOSE)
    return out


def budget_windows(tokens: list[int], first: int, fixed: int, budget: int, repeated: int) -> list[tuple[int, int, int]]:
    """Windows over turns ``first`` on: where their context begins, their first new turn, and the turn behind the last.

    ``fixed`` tokens are taken by the system turn. Prefix sums give the most turns that fit; a turn
    that is too long for any window has one of its own, whole and without context.
    """
    sums, out = np.concatenate([[0], np.cumsum(tokens)]), []
    while first < len(tokens):
        begin = int(np.searchsorted(sums, sums[first] - repeated))
        end = int(np.searchsorted(sums, sums[begin] + budget - fixed, "right")) - 1
        if end <= first:
            begin = first
            end = max(first + 1, int(np.searchsorted(sums, sums[begin] + budget - fixed, "right")) - 1)
        out.append((begin, first, end))
        first = end
    return out


def format_conversations(turns: DataFrame, budget: int = BUDGET, repeated: int = MOST_REPEATED) -> DataFrame:
    """Windows of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by number, equal numbers by role and text, null numbers first; repeated rows
    are turns of their own. Null roles and texts count as empty. A conversation's first system turn
    is kept in all of its windows, and not repeated as context besides. Tokens are counted as words between white space plus markup.

    Long conversations are cut into segments by turn number, which different tasks format; the
    turns just before a segment are its context. ``segment`` and ``window`` give the order.
    """
    bounded(turns.sparkSession)
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**40)))
    rows = turns.select(F.col("conv_id").cast("long"), F.floor(number / SEGMENT).alias("segment"), F.lit(2).alias("kind"), number.alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    context = (rows.where(F.pmod("turn", F.lit(SEGMENT)) >= SEGMENT - CONTEXT)
               .withColumn("segment", F.col("segment") + 1).withColumn("kind", F.lit(1)))
    system = (rows.where(F.col("role") == SYSTEM_ROLE).groupBy("conv_id")
              .agg(F.min(F.struct("segment", "turn", "text")).alias("system"))
              .join(rows.select("conv_id", F.col("segment").alias("of")).distinct(), "conv_id").where(F.col("of") > F.col("system.segment"))
              .select("conv_id", F.col("of").alias("segment"), F.lit(0).alias("kind"), F.col("system.turn"), F.lit(SYSTEM_ROLE).alias("role"), "system.text"))
    keys = ["conv_id", "segment"]
    dealt = rows.union(context).union(system).repartition(*keys).sortWithinPartitions(*keys, "kind", "turn", "role", "text")
    return dealt.mapInArrow(lambda batches: _windows(batches, budget, repeated), WINDOWS)


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[n].to_pylist() for n in names))


def _windows(batches: Iterator[pa.RecordBatch], budget: int, repeated: int) -> Iterator[pa.RecordBatch]:
    """Format segments, their rows in order; no more than two segments' turns are held at a time."""
    for (conversation, segment), own in groupby(_rows(batches, "conv_id", "segment", "kind", "role", "text"), lambda r: r[:2]):
        system, system_at, turns, new, count = None, -1, [], 0, 0
        for _, _, kind, role, text in own:
            if kind == 1 and (role, text) == system:
                continue
            if kind == 0 or kind == 2 and role == SYSTEM_ROLE and system is None:
                system, system_at = (role, text), len(turns) if kind else -1
            if kind:
                turns.append((role, text))
                new += kind == 1
            if len(turns) >= 2 * SEGMENT:
                out = _segment_windows(turns, new, system, system_at, budget, repeated)
                yield _batch(conversation, segment, count, out)
                turns = [t for t in turns[-CONTEXT:] if t != system]
                new, system_at, count = len(turns), -1, count + len(out)
        yield _batch(conversation, segment, count, _segment_windows(turns, new, system, system_at, budget, repeated))


def _segment_windows(turns, first: int, system, system_at: int, budget: int, repeated: int) -> list[tuple]:
    tokens = [len(text.split()) + MARKUP for _, text in turns]
    fixed = len(system[1].split()) + MARKUP if system else 0
    out = []
    for begin, start, end in budget_windows(tokens, first, fixed, budget, repeated):
        kept = [system] if system and system_at < begin else []
        text, spans = _format(kept + turns[begin:end], len(kept) + start - begin)
        out.append((text, sum(tokens[begin:end]) + fixed * len(kept), len(kept) + start - begin, spans))
    return out


def _batch(conversation: int, segment: int, first: int, windows: list[tuple]) -> pa.RecordBatch:
    text, tokens, repeated, spans = zip(*windows) if windows else [()] * 4
    n = len(windows)
    return pa.RecordBatch.from_arrays(
        [pa.array([conversation] * n, pa.int64()), pa.array([segment] * n, pa.int64()), pa.array(range(first, first + n), pa.int32()),
         pa.array(text, pa.string()), pa.array(tokens, pa.int64()), pa.array(repeated, pa.int32()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
        ["conv_id", "segment", "window", "text", "n_tokens", "n_repeated", "loss_spans"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: one row with counts and digests per conversation.

    ``turns_sha256`` covers every turn once, as role and text with a line break after each;
    ``loss_sha256`` and ``loss_chars`` cover the learned texts, one after another. A conversation's
    windows pass through one task in order, a window at a time, as its digests need.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
        for conversation, windows in groupby(_rows(batches, "conv_id", "text", "n_repeated", "loss_spans"), lambda r: r[0]):
            n_turns = n_windows = loss_chars = formatted = 0
            all_turns, loss = hashlib.sha256(), hashlib.sha256()
            for _, text, known, spans in windows:
                n_windows += 1
                formatted += len(text)
                for role, said in parse(text)[known:]:
                    n_turns += 1
                    all_turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
            row = conversation, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), formatted, n_windows
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string() if isinstance(x, str) else pa.int64()) for x in row], names)

    ordered = format_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                   "formatted_chars long, n_windows long")
