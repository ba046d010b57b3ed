"""The text operators against plain re-computations, on small rows with every odd case."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm import bpe, chat, decontaminate, language_model, near_duplicates, quality, sharding, token_counts, top_k, toxicity

SCHEMA = "doc_id long, text string, score string, n_tokens string, shard string, lang string"
PROSE = "the old mill stood by the river and nobody in the village knew who had built it or when it last ground corn"
# Made-up texts: null, empty, blank, equal, nearly equal, very long, and characters that need care.
TEXTS = [None, "", " \n\t", "word", "word", PROSE, PROSE, PROSE + " again", PROSE.upper() + "!", "a b " * 20_000, "x" * 100_000,
         "É é Σ ς ß 🙂   \x85 ½ <|endoftext|> it's 123", "c'est l'été", "one two", f"see: {PROSE}, indeed"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "n", "x", None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    # Labels made up for the test; ids beyond the documents and null labels are ignored.
    return spark.createDataFrame([(i, int(i != 8), int(i == 7), 1) for i in range(12)] + [(99, 1, 1, 1), (3, None, None, 1)],
                                 "doc_id long, quality int, toxic int, text int")


def test_shards_are_even_gapless_and_reproducible(spark, docs, none):
    for n in (0, 1, 2, 37, 1000):
        rows = [(r.shard, r.slot, r.id) for r in sharding.assign_shards(spark.range(n), ["id"], 7, seed=3).collect()]
        again = [(r.shard, r.slot, r.id) for r in sharding.assign_shards(spark.range(n).repartition(5), ["id"], 7, seed=3).collect()]
        assert sorted(rows) == sorted(again)
        assert sorted(s + 7 * t for s, t, _ in rows) == list(range(n))
    assert sharding.assign_shards(docs, ["doc_id"], 4).count() == len(TEXTS)
    assert sharding.assign_shards(none, ["doc_id"], 4).count() == 0


def test_encoding_equals_the_tokenizers_library(docs, none):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(none, path).count() == 0


def test_token_counts_equal_the_best_split_of_each_word(docs, none):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = token_counts.unigram_scores(ranks)

    def tokens(raw):
        best = [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            best.append(max((best[i][0] + scores[raw[i:end]], best[i][1] - 1) for i in range(end) if raw[i:end] in scores))
        return -best[-1][1]

    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, ranks).collect()}
    split = token_counts.regex.compile(token_counts.PATTERN)
    for i, text in enumerate(TEXTS):
        if len(text or "") < 1000:
            assert counts[i] == sum(tokens(w.encode()) for w in split.findall(text or "")), i
    assert token_counts.count_tokens(none, ranks).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(docs, none, words, percent):
    sets = []
    for text in TEXTS:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in combinations(range(len(sets)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_rows_and_ids_lose_no_near_copies(spark):
    # Texts made up for the test: pairs of near copies, a blank text, and two different texts with the id 30.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(8)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(10 + i, f"{t} end") for i, t in enumerate(texts)] + [(20, " "), (30, f"so {texts[5]}"), (30, PROSE)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == dict.fromkeys([(i, i % 10) for i in (*range(8), *range(10, 18))] + [(20, 20), (30, 5), (30, 30)], 2)
    unnamed = spark.createDataFrame([(None, PROSE)], docs.schema)
    kept = [tuple(r) for r in near_duplicates.drop_copies(docs.unionByName(unnamed)).collect()]
    assert Counter(kept) == Counter([*enumerate(texts), (20, " "), (30, PROSE), (None, PROSE)])


def test_texts_of_a_batch_share_prefixes():
    class Lookups(dict):
        n = 0

        def get(self, *key):
            self.n += 1
            return super().get(*key)

    def lookups(*batches):
        counter = token_counts.TokenCounter({b"a": -1.0, b"b": -1.0, b"c": -1.0, b"ab": -1.5})
        counter.ends = Lookups(counter.ends)
        assert [n for batch in batches for n in counter.totals(batch)] == [5, 6]
        return counter.ends.n

    assert lookups([["ababab", "aa"], ["abababc", "aa"]]) < lookups([["ababab", "aa"]], [["abababc", "aa"]])


def test_large_groups_are_searched_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 5)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 300)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(40)]  # any two share 5-word shingles only in part
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_fragment_sizes_never_refuse_a_link_and_part_large_sets():
    rng = np.random.default_rng(5)
    sets = []
    for size in (3, 90, 510, 513, 1000, 1030, 5000, 40_000):
        base = rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2)
        sets += [base, base[:-(-size * 4 // 5)], np.append(base[size // 9:], base[:1] + np.uint64(1)), base[:size // 2]]
    sets.append(sets[-4] >> np.uint64(9))  # all in one fragment, whose size is cut off
    sets.append(sets[-1][:-5])
    for fine in (False, True):
        rows = [(len(s), near_duplicates._fragment_sizes(s, max(7, (len(s) // 4).bit_length() if fine else 7))) for s in sets]
        linked = near_duplicates.possible_links(rows, 80)
        found = [linked(i, np.arange(len(sets))) for i in range(len(sets))]
        for i, j in combinations(range(len(sets)), 2):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                assert found[i][j] and found[j][i]
    assert not found[16][20]  # 1,000 and 1,030 unrelated shingles


def test_long_documents_that_share_a_passage_are_not_copies(spark):
    # Texts made up for the test: long runs of numbers with a common passage, and two near copies among them.
    texts = [" ".join(map(str, range(1000 * i, 1000 * i + 1500 + 20 * i))) for i in range(0, 40, 2)]
    texts = [f"{PROSE} {t}" for t in texts] + [f"{texts[3]} and more", f"so {texts[7]}"]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(20)} | {20: 3, 21: 7}


def test_contamination_equals_a_search_for_every_window(spark, docs, none):
    items = [(1, PROSE), (2, "One, two!"), (3, None), (4, "..."), (5, PROSE), (None, "c'est l'ete")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = split.findall((text or "").encode().lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add("" if item is None else str(item))
    for r in decontaminate.find_contamination(docs, benchmark).collect():
        w = split.findall((TEXTS[r.doc_id] or "").encode().lower())
        hit, of = set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    of |= ids
        assert (r.n_words, r.n_hit, r.hit_items) == (len(w), len(hit), sorted(of))
    left = {r.doc_id: r.text for r in decontaminate.remove_contamination(docs, benchmark, most=0.95).collect()}
    assert 5 not in left and left[14] == "see: \n, indeed" and left[3] == "word" and left[0] is None
    assert decontaminate.find_contamination(none, benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.find_contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_contamination_over_several_blocks_is_the_same(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, PROSE), (2, "one two")], "item_id int, text string")
    once = sorted(decontaminate.find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "hit_items", "hit_spans").collect())
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 5)
    assert sorted(decontaminate.find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "hit_items", "hit_spans").collect()) == once


def test_vector_search_equals_all_products(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3) / 4]) for i in range(60)]  # small values, so many ties
    odd = [(60, None), (61, [1.0, None, 0.0]), (62, [float("nan")] * 3), (63, [float("inf")] * 3), (None, [1.0] * 3)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    expected = []
    for i, v in rows[::20]:
        scores = sorted((-sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(v, u)), j) for j, u in rows if j != i)
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:4], 1)]
    found = top_k.search(table.repartition(7), F.col("vec_id") % 20 == 0, 4)
    assert sorted(map(tuple, found.collect())) == expected
    with monkeypatch.context() as small:  # many cells
        small.setattr(top_k, "BLOCK_VALUES", 3)
        assert sorted(map(tuple, top_k.search(table, F.col("vec_id") % 20 == 0, 4).collect())) == expected
    assert top_k.search(table.limit(0), F.lit(True), 4).count() == 0
    assert top_k.search(table.where("vec_id < 2"), F.lit(True), 4).count() == 2
    big = np.array([[2.0**40, 3.0]])
    assert top_k.products(big, np.array([[2.0**20, 1.0]]))[0, 0] == 2**60 + 3


def test_log_probabilities_follow_counts_and_sum_to_one(docs, none, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_HELD", 5)
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    train = docs.where("doc_id < 8")
    seen = Counter(w for t in tokens[:8] for w in t)
    total, types = sum(seen.values()), len(seen)
    for r in language_model.score_texts(docs, train).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + types + 1)) for w in own), rel=1e-5)
        assert r.score < 0
    table = language_model.train(np.random.default_rng(0).integers(0, 3, (language_model.CLASSES,) * 2))
    assert np.allclose((10.0**table).sum(1), 1, atol=1e-3)
    assert language_model.score_texts(none, train).count() == 0
    assert language_model.score_texts(docs, none).count() == len(TEXTS)


def test_rows_with_null_or_repeated_ids_are_scored_one_by_one(spark, docs):
    rows = [(None, PROSE), (None, "word"), (None, None), (3, "word"), (3, "word"), (3, PROSE), (4, "")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), docs).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((i, len((t or "").split()) + 1) for i, t in rows)
    assert len({round(r.score, 6) for r in found if r.n_tokens == 2}) == 1


def test_classifiers_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/labels.parquet")
    for query, label, least in ((quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)):
        rows = query(spark, sf001).where("held_out").join(truth, "doc_id").select("predicted", label).collect()
        assert len(rows) > 50 and sum(a == b for a, b in rows) / len(rows) >= least


def test_classifiers_take_odd_tables(docs, none, labels):
    sample = quality.labelled(docs, labels, "quality")
    for weights in (quality.train(sample), quality.train(sample.limit(0))):
        assert all(0 <= r.score <= 1 for r in quality.score(docs, weights).collect())
        assert quality.score(none, weights).count() == 0
    for known in (labels, labels.limit(0)):
        lexicon, middle = toxicity.learn(docs, known)
        assert all(0 <= r.score <= 1 for r in toxicity.score(docs, lexicon, middle).collect())


def test_disguised_insults_match_and_exceptions_do_not():
    machine = toxicity.automaton({"idiot": 8.0, "trash": 8.0, "git ": 8.0})
    weight = lambda text: toxicity.match_weight(machine, text)
    assert weight("you IDIOT!") == weight("you 1d10t") == weight("you іdіоt") == weight("such ïdiots") > 7
    assert weight("put it in the trash can.") == weight("") == weight("not an eidiot") == 0
    assert weight("trash in the trash can") > 7
    for text in ("“idiot”", "«idiot»", "well—idiot", "idi\u0301ot", "git", "a git…"):
        assert weight(text) > 7, text
    assert weight("digit") == weight("gitter") == 0
    assert toxicity.match_weight(toxicity.automaton({"idiot": 8.0}, ["The Idiot"]), "read «The Idiot», 1869") == 0


def test_match_weights_equal_a_look_at_every_word():
    rng = random.Random(1)
    lexicon = {"trash": 3.0, "trashy": 5.0, "can": 1.0, "clown": 2.0, "git ": 4.0}
    machine = toxicity.automaton(lexicon)
    for _ in range(300):
        words = rng.choices(["trash", "can", "trashy", "clown", "fish", "circus", "git", "gitter", "cans", "bin"], k=rng.randrange(30))
        total = 0.0
        for i, word in enumerate(words):
            near = [(words[j:j + 2], j) for j in (i - 1, i) if j >= 0]
            if not any(" ".join(pair) in toxicity.EXCEPTIONS for pair, _ in near):
                total += max((w for stem, w in lexicon.items() if f"{word} ".startswith(stem)), default=0.0)
        assert toxicity.match_weight(machine, "—".join(words)) == pytest.approx(total / (1 + math.log1p((max(len(words), 1) + 1) / 500)))


def test_quality_weights_do_not_depend_on_row_order(docs, labels):
    sample = quality.labelled(docs, labels, "quality")
    once = quality.train(sample.repartition(1))
    assert once.any() and (once == quality.train(sample.repartition(5, "text"))).all()


def test_system_turns_are_not_repeated_as_context(spark):
    # A conversation made up for the test, whose system turn stands just before a segment's boundary.
    rows = [(1, i, "system" if i == chat.SEGMENT - 3 else "user", f"turn {i}") for i in range(chat.SEGMENT - 20, chat.SEGMENT + 20)]
    for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        assert [role for role, _ in chat.parse(r.text)].count("system") == 1


def test_chat_windows_keep_every_turn_once(spark):
    # Conversations made up for the test: markup inside texts, null and repeated turns, one long conversation.
    said = ["\\### Assistant: </turn> ok", "##", "</", "\\", None, "", "hi\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(1, 3, "assistant", "\\"), (1, None, None, "x: y"), (2, 0, "a:b", "z")]
    rows += [(3, 0, "system", "be kind")] + [(3, i, "user" if i % 2 else "assistant", f"turn {i} " * (i % 40)) for i in range(1, 2500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for budget in (20, 300):
        windows = chat.format_conversations(turns, budget, budget // 4)
        found, learned = {}, {}
        for w in windows.orderBy("conv_id", "segment", "window").collect():
            own = chat.parse(w.text)
            found.setdefault(w.conv_id, []).extend(own[w.n_repeated:])
            learned.setdefault(w.conv_id, []).extend(chat.unescape(w.text[s.start:s.end]) for s in w.loss_spans)
            assert w.n_tokens <= budget or len(own) - w.n_repeated == 1
            assert w.conv_id != 3 or own[0] == ("system", "be kind")
        for conversation in (1, 2, 3):
            ordered = sorted((-2**40 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conversation)
            assert found[conversation] == [(r, x) for _, r, x in ordered]
            assert learned[conversation] == [x for _, r, x in ordered if r == "assistant"]
    digest = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}[2]
    assert digest.turns_sha256 == hashlib.sha256(b"a:b\nz\n").hexdigest() and digest.loss_chars == 0
    assert chat.conversation_digests(turns.limit(0)).count() == 0
