"""Training-text operators against plain versions, on small tables with odd rows.  All texts are made up."""

import itertools
import os
import random
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (
    byte_bpe, decontamination, jaccard_join, language_id, license_scan, lm_scoring, quality_rules, substring_dedup, suffix_dedup, topk_search,
)
from larder.llm.text_arrays import split_words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DOCS = "doc_id bigint, text string, lang string, size int"


def prose(seed: int, n: int, vocabulary: int = 300) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


PASSAGE = prose(1, 120)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null, empty and white texts, a long text, clashing column names."""
    base = prose(2, 200)
    near = base[:100] + ["changed"] + base[101:]
    texts = [
        base, base, near, prose(3, 40) + PASSAGE + prose(4, 30), prose(5, 90) + PASSAGE, PASSAGE[:60] + prose(6, 20),
        prose(7, 20_000), ["one"], ["one"], ["Two", "words"], ["x" * 5000],
    ]
    rows = [(i, "\n".join(t) if i % 2 else " ".join(t), "aa", 1) for i, t in enumerate(texts)]
    rows += [(20, None, None, None), (21, "", "bb", 2), (22, " \t\n ", None, 3), (23, "don't  stop ½ 漢字 😀\r\n\r\n'll", "bb", 4)]
    return spark.createDataFrame(rows, DOCS).withColumn("n_words", F.lit("kept aside"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_gives_the_library_ids_and_the_same_text(docs, nothing):
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()}
    for row in docs.collect():
        assert got[row.doc_id].ids == coder.encode_ordinary(row.text or "")
        assert bytes(got[row.doc_id].decoded).decode() == (row.text or "")
    assert byte_bpe.encode(nothing, RANKS).count() == 0
    at_once = {r.doc_id: r for r in byte_bpe.encode(docs, RANKS, decoded=True).collect()}
    assert at_once == got


def test_pre_tokens_follow_the_pattern():
    rng, pattern = random.Random(8), regex.compile(byte_bpe.PATTERN)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", " ", "\x1c", "1", "½", "é", "漢", "!", "R", "😀", "́", "\x00"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert byte_bpe.pre_tokens(text.encode()) == [t.encode() for t in pattern.findall(text)]


@pytest.mark.parametrize("words, similarity", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_near_copies_are_the_linked_ones(docs, nothing, words, similarity):
    sets = {}
    for row in docs.collect():
        w = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(w[i : i + words]) for i in range(max(len(w) - words, 0) + 1)} if w else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, words, similarity).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert jaccard_join.similar_groups(nothing, words, similarity).count() == 0


@pytest.mark.parametrize("list_rows, frequent", [(jaccard_join.LIST_ROWS, jaccard_join.FREQUENT), (5, 2)])
def test_near_copies_in_long_index_lists(spark, monkeypatch, list_rows, frequent):
    monkeypatch.setattr(jaccard_join, "LIST_ROWS", list_rows)
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    rng, texts = random.Random(5), []
    for start in range(12):
        base = prose(100 + start % 4, 30 + 5 * start, 60)
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(60)}"
            texts.append(text[rng.randrange(3) :])
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in texts]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(table, 3, Fraction(4, 5)).collect()}
    assert got == dict(enumerate(component)) and 1 < len(set(component)) < len(component)


def test_repeated_passages_go_to_the_word(docs, nothing):
    first, want = {}, {}
    for row in docs.orderBy("doc_id").collect():
        w = (row.text or "").encode().split()
        keep = np.ones(len(w), bool)
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), row.doc_id) < row.doc_id:
                keep[i : i + 50] = False
        want[row.doc_id] = (len(w), [x for x, k in zip(w, keep) if k])
    got = substring_dedup.remove_repeats(docs, 50)
    assert got.columns == ["doc_id", "text", "lang", "size", "n_words", "n_removed"]
    for row in got.collect():
        assert (row.n_words, (row.text or "").encode().split()) == want[row.doc_id]
        assert row.n_removed == row.n_words - len(want[row.doc_id][1])
    assert substring_dedup.remove_repeats(nothing, 50).count() == 0


def test_anchors_take_little_memory():
    words = split_words(pa.array([" ".join(prose(i, 1000)) for i in range(50)]))
    tracemalloc.start()
    starts, at, seeds = substring_dedup.anchors(words, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * words.hashes.nbytes
    assert len(starts) == 50 * 951
    assert all(a == s + seeds[s : s + 43].argmin() for s, a in zip(starts, at))


def test_seeds_of_many_texts_take_little_memory():
    class Rows:
        """Stands for a table: gives back the function that would run over its batches."""

        def where(self, _):
            return self

        def mapInArrow(self, find, _):
            return find

    texts = pa.array([" ".join(prose(i, 1000)) for i in range(20)] * 30)
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    tracemalloc.start()
    rows = sum(found.num_rows for found in substring_dedup.seed_table(Rows(), 50)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 10 * len(texts)
    assert peak < 12 * texts.nbytes, peak / texts.nbytes


def test_suffix_neighbours_find_shared_passages(docs, nothing):
    got = {r.doc_id: r for r in suffix_dedup.repeated_passages(docs, 50).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5}
    low, high = got[3].passages[0]
    assert low <= 40 and high >= 160 and high - low < 130
    assert suffix_dedup.repeated_passages(nothing, 50).count() == 0


def test_every_place_of_a_shared_passage_is_reported(spark, docs):
    texts = [(PASSAGE + prose(20 + i, 60)) * 100 for i in range(2)]
    # The first of these has the passage twice, once as the second has it.
    texts += [prose(22, 200) + prose(23, 80) + prose(22, 200)[60:130] + prose(24, 80), prose(22, 200)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(30 + i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    words = {r.doc_id: (r.text or "").encode().split() for r in table.collect()}
    owners, want = {}, {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            owners.setdefault(tuple(w[k : k + 50]), set()).add(i)
    for i, w in words.items():
        covered = np.zeros(len(w) + 2, bool)
        for k in range(len(w) - 49):
            covered[k + 1 : k + 51] |= len(owners[tuple(w[k : k + 50])]) > 1
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        if len(edges):
            want[i] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    got = {r.doc_id: r for r in suffix_dedup.repeated_passages(table, 50).collect()}
    assert {i: [tuple(p) for p in r.passages] for i, r in got.items()} == want
    assert all(r.n_repeated == sum(b - a for a, b in want[i]) and i not in r.other_doc_ids for i, r in got.items())


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, docs, nothing):
    item = " ".join(PASSAGE[30:75])
    items = spark.createDataFrame([(1, item.upper()), (2, item), (3, "too short"), (4, None), (5, " ".join(prose(9, 40)))], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.start_word for r in decontamination.benchmark_passages(docs, items).collect()}
    assert got == {(3, 1): 70, (3, 2): 70, (4, 1): 120, (4, 2): 120}  # document 5 holds two thirds of the items
    assert decontamination.benchmark_passages(nothing, items).count() == 0


def test_leaks_are_those_of_a_plain_search(spark):
    items = [prose(60 + i, 12 + 3 * i, 40) for i in range(6)]
    docs = []
    for i in range(60):
        passage = list(items[i % 6])
        for _ in range(i % 4):
            passage[(7 * i) % len(passage)] = "other"
        docs.append(prose(200 + i, 20, 40) + (passage if i % 3 else []) + prose(300 + i, 15, 40))
    shingles = lambda w: {" ".join(w[k : k + 5]) for k in range(len(w) - 4)}
    want = set()
    for (d, doc), (k, item) in itertools.product(enumerate(docs), enumerate(items)):
        for start in range(len(doc) - 4):
            a, b = shingles(doc[start : start + len(item)]), shingles(item)
            if sum(map(len, a & b)) >= 0.8 * sum(map(len, a | b)):
                want.add((d, k))
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} bigint, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(*tables).collect()}
    assert got == want and len(want) >= 10


def test_languages_of_held_out_texts(spark, nothing):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schr", "unt", "elb"]}
    rng = random.Random(10)
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30)), k, i) for i, k in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame(rows + [(100, None, "aa", 0), (101, "12 ½ !", None, 0), (102, "\u0301 \u0308", None, 0)], DOCS)
    vocabulary = language_id.letter_pieces(byte_bpe.read_ranks(RANKS))
    model = language_id.fit(table.where("doc_id < 40"), vocabulary)
    for row in language_id.identify(table, model).collect():
        assert row.lang_pred == (row.lang if row.doc_id < 100 else "und") and 0 <= row.score <= 1
    assert language_id.identify(nothing, language_id.fit(nothing, vocabulary)).count() == 0


def test_rare_languages_are_learnt_beside_a_frequent_one(spark):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schr", "unt", "elb"], "cc": ["oix", "eau", "gny"]}
    rng = random.Random(12)
    languages = ["aa"] * 2000 + ["bb"] * 4 + ["cc"] * 3
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(30)), k, i) for i, k in enumerate(languages)]
    table = spark.createDataFrame(rows, DOCS)
    model = language_id.fit(table, language_id.letter_pieces(byte_bpe.read_ranks(RANKS)), max_rows=20)
    got = language_id.identify(table.where("doc_id >= 1990"), model).collect()
    assert [r.doc_id for r in got if r.lang_pred != r.lang] == []


def test_segmentations_are_summed():
    pieces = language_id.Pieces(["a", "ab", "b", "ba"])
    found = pieces.find(["aba", "c"])
    chance = np.array([[0.1], [0.2], [0.3], [0.4], [0.01]])
    assert np.allclose(found.whole(found.forward(chance))[:, 0], [0.1 * 0.3 * 0.1 + 0.2 * 0.1 + 0.1 * 0.4, 0.01])


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(-9, 9, (400, 8))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [1, 2])]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    want = []
    for i in range(0, 400, 20):
        score = x @ x[i]
        order = [j for j in np.lexsort((np.arange(400), -score)) if j != i][:20]
        want += [(i, rank, int(j), int(score[j])) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in topk_search.top_k(table, table.where("id % 20 = 0"), 20).collect()) == want
    assert topk_search.top_k(table.limit(0), table.limit(0), 20).count() == 0


def test_very_long_vectors_take_part_and_scores_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "PIVOT_ROWS", 20)
    monkeypatch.setattr(topk_search, "RING", 16)
    rng = np.random.default_rng(12)
    x = (rng.normal(size=(300, 6)) * 10.0 ** rng.integers(0, 4, (300, 1))).astype(int).astype(object)
    x[7] = [64 * 10**12, 3, 0, 0, -1, 0]  # its score with a vector like itself does not fit 64 bits
    x[20] = [-64 * 10**12, 0, 5, 0, 0, 1]
    x[40] = [(1 << 63) - 1] * 6
    x[60] = [0] * 6
    table = spark.createDataFrame([(i, [int(e) for e in v]) for i, v in enumerate(x)], "id bigint, vector array<bigint>")
    want = []
    for i in range(0, 300, 20):
        score = [max(min(int((v * x[i]).sum()), (1 << 63) - 1), 1 - (1 << 63)) for v in x]
        order = [j for j in sorted(range(300), key=lambda j: (-score[j], j)) if j != i][:5]
        want += [(i, rank, j, score[j]) for rank, j in enumerate(order, 1)]
    assert sorted(tuple(r) for r in topk_search.top_k(table, table.where("id % 20 = 0"), 5).collect()) == want


def test_word_counts_behind_the_scores_are_exact(docs, nothing):
    got = {r.doc_id: r for r in lm_scoring.score(docs, "doc_id != 6").collect()}
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    seen: dict = {}
    for i, words in texts.items():
        for w in words if i != 6 else ():
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    for i, words in texts.items():
        base = sum(np.log10((seen.get(w, 0) + 1) / (total + len(seen) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 0
    assert lm_scoring.score(nothing, "true").count() == 0


@pytest.mark.parametrize("block_bytes", [lm_scoring.BLOCK_BYTES, 20_000])
def test_scores_are_near_those_from_exact_pair_counts(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", block_bytes)
    texts = {r.doc_id: [None, *(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    trained = [w for i, w in texts.items() if i != 4]
    words, pairs = Counter(x for w in trained for x in w[1:]), Counter(p for w in trained for p in zip(w, w[1:]))
    total = sum(words.values()) + len(words) + 1
    for row in lm_scoring.score(docs, "doc_id != 4").collect():
        want = 0
        for a, b in zip(texts[row.doc_id], texts[row.doc_id][1:]):
            base, weight = (words[b] + 1) / total, lm_scoring.PAIR_WEIGHT
            want += np.log10(weight * pairs[a, b] / words[a] + (1 - weight) * base if words[a] else base)
        # A level is at most a factor of 1.25 off, and few probes find a pair by chance.
        assert abs(row.score - want) <= 0.03 * row.n_tokens + 0.1


def test_filtered_counts_are_near_the_true_ones():
    rng = np.random.default_rng(7)
    hashes = rng.integers(0, 1 << 63, 60_000, np.uint64) << np.uint64(1)
    counts = np.append(np.ones(30_000, np.int64), [2, 3, 80_000_000, 3_000_000_000, *rng.integers(1, 10_000, 9_996)])
    model = lm_scoring.CountFilter(hashes[:40_000], counts)
    got = lm_scoring.LEVEL_COUNTS[model.levels(hashes)]
    close = np.abs(np.log(got[:40_000] / counts)) <= np.log(1.26)
    assert close.mean() > 0.98 and (got[:40_000] >= counts / 1.26).all()
    assert (got[:30_000] == 1).mean() > 0.98 and (got[40_000:] == 0).mean() > 0.98
    assert (lm_scoring.whole(lm_scoring.short(hashes).tobytes()) == hashes >> np.uint64(24) << np.uint64(24)).all()


def test_licence_notices(spark, docs):
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(50, "Some words.\nReleased under the MIT License.\nMIT is a place."), (51, "licensed under cc by-nc 4.0.")], "doc_id bigint, text string"))
    got = {(r.doc_id, r.paragraph, r.family) for r in license_scan.notices(table, license_scan.fit(table)).collect()}
    assert got == {(50, 2, "MIT"), (51, 1, "CC-BY-NC")}


def test_licence_notices_wrapped_over_lines(spark, docs):
    # Made-up source files with the usual notices.
    mit = """# Copyright Some Author
#
# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, and to permit persons to do so.
x = 1"""
    bsd = """/* Copyright Some Author
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met: */"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    apart = "Permission is hereby granted, free of charge,\n\nto any person obtaining a copy"
    lgpl = gpl.replace("program", "library").replace("General", "Lesser General")
    rows = list(enumerate([mit, bsd, gpl, apart, lgpl, "Words.\nAll rights reserved."], 60))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = sorted((r.doc_id, r.paragraph, r.family) for r in license_scan.notices(table, license_scan.fit(table)).collect())
    assert got == [(60, 3, "MIT"), (61, 2, "All rights reserved"), (61, 4, "BSD"), (62, 1, "GPL"), (64, 1, "LGPL"), (65, 2, "All rights reserved")]


def test_licence_notices_in_many_wordings(spark):
    # Made-up source files: most of this corpus is notices, in wordings that are not all templates.
    wordings = {
        "Licensed under the MIT License.": "MIT", "Distributed under the MIT License.": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "Released under the MIT License.": "MIT", "Licensed under the GNU General Public License v3.0": "GPL",
        "// SPDX-License-Identifier: Apache-2.0": "Apache", "This software is distributed under the terms of the BSD 3-Clause License": "BSD",
        "The code is licensed under the GNU Lesser General Public License, v2.1": "LGPL",
    }
    clean = ["He studied at MIT under the old rules.", "A license to drive is required.", "The general public is welcome under the tent."]
    texts = [*wordings, *clean] * 12 + [" ".join(prose(i, 12)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.family for r in license_scan.notices(table, license_scan.fit(table)).collect()}
    assert got == {i: wordings[t] for i, t in enumerate(texts) if t in wordings}
    empty = table.limit(0)
    assert license_scan.notices(empty, license_scan.fit(empty)).count() == 0


def test_licence_model_learns_from_every_line(spark):
    texts = ["one line\n\nof the work\nMIT License", None, "", "the work " * 1000, *["of the work"] * 9000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lines = license_scan.unknown_lines(table, license_scan.fit(table.limit(0)))
    assert lines.agg(F.sum("n")).first()[0] == 9003
    assert {r.teaches for r in lines.collect()} == {True, False}


def test_quality_rules_separate_noise(spark, docs, nothing):
    rows = [(i, " ".join(prose(i, 40)) if i % 2 else "$$$ ".join(prose(i, 40)), "aa", i % 2) for i in range(200)]
    table = quality_rules.with_statistics(spark.createDataFrame(rows, DOCS))
    score = quality_rules.fit(table.where("doc_id < 100").withColumn("label", F.col("size")))
    assert table.where("doc_id >= 100").where((score >= 0.7) != (F.col("size") == 1)).count() == 0
    assert quality_rules.with_statistics(docs).where(score.between(0, 1)).count() == docs.count()
    empty = quality_rules.with_statistics(nothing)
    assert empty.select(quality_rules.fit(empty.withColumn("label", F.lit(1)))).count() == 0


def test_quality_statistics_are_shares_of_the_whole_text(spark):
    text = "Ab c,\n9!é #"
    row = quality_rules.with_statistics(spark.createDataFrame([(1, text, "aa", 0)], DOCS)).select("stats.*").first()
    for name, chars in quality_rules.KINDS.items():
        assert row[name] == sum(c in chars for c in text) / len(text)
    assert row.per_blanks == len(text) / 3


def test_a_corpus_without_languages_keeps_its_texts(spark, docs):
    table = docs.drop("n_words").withColumn("lang", F.lit(None).cast("string"))
    more = spark.createDataFrame([(40, "12 ½ !", None, 0)], DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, table.union(more), "")
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - {20, 21, 22}
