"""The corpus pipeline and its stages on a small made-up corpus with odd rows and clashing column names."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline as P
from larder.llm import byte_bpe

SYLLABLES = {"aa": ["ka", "to", "mi", "ne"], "bb": ["schr", "unt", "elb", "och"]}


def prose(seed, n, lang="aa"):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n)]


PASSAGE, ITEM = prose(1, 70), prose(2, 30)
TEXTS = {
    0: prose(3, 90), 1: prose(3, 90)[:-1] + ["changed"],  # a near copy
    2: prose(4, 40) + PASSAGE, 3: prose(5, 40) + PASSAGE + prose(6, 20),  # a shared passage
    4: prose(7, 20) + ITEM + prose(8, 20), 5: PASSAGE,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, " ".join(t), "aa") for i, t in TEXTS.items()]
    rows += [(100 + i, " ".join(prose(100 + i, 30, lang)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(200, None, "aa"), (201, "", None), (202, "12 !", "bb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("n_chars", F.length("text").cast("bigint"))
    # Names that the operators use for their own results.
    for name in ("score", "lang_pred", "n_words", "n_removed", "row"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(ITEM)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = [{200, 201, 202}, {1}, {5}, {4}]
    for (_, stage), ids in zip(P.STAGES, gone):
        before = {r.doc_id: r for r in docs.collect()}
        kept = stage(spark, docs, tables)
        assert kept.dtypes == docs.dtypes
        after = {r.doc_id: r for r in kept.collect()}
        assert set(before) - set(after) == ids
        for i, row in after.items():
            text = " ".join(prose(5, 40) + prose(6, 20)) if stage is P.cut_repeated_passages and i == 3 else before[i].text
            assert " ".join(row.text.split()) == text and row.n_chars == len(row.text)
            assert row.asDict() | {"text": 0, "n_chars": 0} == before[i].asDict() | {"text": 0, "n_chars": 0}
        docs = kept.checkpoint()


def test_languages_are_found_with_each_text_sent_to_python_once(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sent, send = [], type(docs).mapInArrow

    def noted(rows, *args):
        sent.append(rows.schema.json().count('"name":"text"'))
        return send(rows, *args)

    monkeypatch.setattr(type(docs), "mapInArrow", noted)
    assert P.keep_known_languages(spark, docs, tables).columns == docs.columns
    assert set(sent) == {1}


def test_the_whole_run_ends_in_token_ids(spark, tables):
    got = {r.doc_id: r.ids for r in P.run(spark, tables).collect()}
    assert set(got) == {0, 2, 3, *range(100, 140)}
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert got[0] == coder.encode_ordinary(" ".join(TEXTS[0]))
