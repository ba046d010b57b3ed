"""Each stage of the corpus pipeline on small tables: what it drops, what it changes, and that columns survive."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repopulse.llm import bpe

WORDS = "river mill village corn stone bridge winter road house garden letter morning field window summer market".split()
#: Names that helper columns of the stages have.
EXTRA = ["score", "weight", "text_key", "first", "kept", "N_Words", "n_hit", "hit_items", "hit_spans", "odd `name`.x"]
JUNK, TOXIC, COPIES, LEAK, NULL, EMPTY = range(100, 120), range(200, 220), (300, 301), 400, 500, 501
PASSAGE = "seven grey geese crossed the frozen lake while two boys counted every wing aloud"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Documents, labels and a benchmark item made up for the test.
    rng = random.Random(3)
    prose = lambda n=60: " ".join(rng.choice(WORDS) for _ in range(n)) + "."
    texts = {i: prose() for i in range(40)}
    texts |= {i: " ".join(f"$$ {rng.randrange(10**6)} ## BUY" for _ in range(20)) for i in JUNK}
    texts |= {i: f"{prose(20)} you “idiot” {prose(20)} such a m0ron {prose(10)}" for i in TOXIC}
    texts |= dict.fromkeys(COPIES, prose(80)) | {LEAK: f"{prose(40)} {PASSAGE} {prose(40)}", NULL: None, EMPTY: ""}
    texts[COPIES[1]] += " end"
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or ""), *["mine"] * len(EXTRA)) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c.replace('`', '``')}` string" for c in EXTRA)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in JUNK), int(i in TOXIC)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.mark.parametrize(("stage", "gone"), [(corpus_pipeline.keep_good, {*JUNK}), (corpus_pipeline.drop_toxic, {*TOXIC}),
                                             (corpus_pipeline.keep_one_of_each, {COPIES[1]}), (corpus_pipeline.remove_benchmarks, set())])
def test_filters_drop_what_they_should_and_keep_all_columns(spark, tables, docs, stage, gone):
    before = {r.doc_id: r for r in docs.collect()}
    left = stage(spark, docs, tables)
    assert left.schema.simpleString() == docs.schema.simpleString()
    after = {r.doc_id: r for r in left.collect()}
    assert {i for i in before if i not in after} - {NULL, EMPTY} == gone
    for i, row in after.items():
        if i == LEAK and stage is corpus_pipeline.remove_benchmarks:
            assert row.text == before[i].text.replace(PASSAGE, "\n") and row.n_chars == len(row.text)
            assert row[5:] == before[i][5:]
        else:
            assert row == before[i]
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_null_and_empty_texts_pass_all_filters_after_the_first(spark, tables, docs):
    odd = docs.where("doc_id >= 500")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_one_of_each, corpus_pipeline.remove_benchmarks):
        assert stage(spark, odd, tables).count() == 2


def test_the_whole_pipeline_ends_in_the_tokens_of_clean_texts(spark, tables, docs):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    before = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert {*found} - {NULL, EMPTY} == {*range(40), COPIES[0], LEAK}
    for i, row in found.items():
        ids = library.encode((before[i] or "").replace(PASSAGE, "\n"), add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
