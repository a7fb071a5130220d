"""Vector codes, ranked search and URL verdicts against plain versions.  All texts and addresses are made up."""

import math
import random
import re
from collections import Counter

import pytest

from larder.llm import ranked_search, url_filter, vector_codes

VECTORS = "id bigint, vector array<bigint>, error string"


def plain_codes(x, parts, entries, rounds):
    """k-means of vector parts with Python's whole numbers: the code and the error of each row."""
    width = len(x[0]) // parts
    cut = [[row[p * width : (p + 1) * width] for row in x] for p in range(parts)]
    books = [rows[:entries] for rows in cut]

    def assign(p):
        away = [[sum((a - b) ** 2 for a, b in zip(row, entry)) for entry in books[p]] for row in cut[p]]
        return [(min(row), row.index(min(row))) for row in away]

    for _ in range(rounds):
        for p in range(parts):
            found = assign(p)
            for k in range(len(books[p])):
                own = [row for row, (_, i) in zip(cut[p], found) if i == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    found = list(zip(*(assign(p) for p in range(parts))))
    return [(bytes(i for _, i in row), sum(d for d, _ in row)) for row in found], books


@pytest.mark.parametrize("reach", [9, 3_000_000, 1 << 60])
def test_vector_codes_are_exact_at_any_size(spark, reach):
    rng = random.Random(reach)
    x = [[rng.randrange(-9, 9) for _ in range(8)] for _ in range(120)]
    x[5] = x[6] = x[50]
    x[0][3], x[60][1], x[61][7], x[62][7] = reach, -reach, reach - 1, reach // 2
    rows = [(i, v, "kept") for i, v in enumerate(x)] + [(900, None, ""), (901, [None] * 8, ""), (902, [1, 2], ""), (903, [], None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    books = vector_codes.learn(table, parts=2, entries=10, rounds=3)
    want, plain_books = plain_codes(x, 2, 10, 3)
    assert [b.tolist() for b in books] == plain_books
    got = {r.id: (bytes(r.code), r.error) for r in vector_codes.encode(table, books).collect()}
    assert got == {i: (code, error if error < 1 << 63 else None) for i, (code, error) in enumerate(want)}


def test_vector_codes_of_nothing(spark):
    table = spark.createDataFrame([(1, None, "")], VECTORS)
    assert vector_codes.encode(table, vector_codes.learn(table)).count() == 0


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    bags = {i: Counter(terms(t)) for i, t in docs}
    n, total = sum(bool(b) for b in bags.values()), sum(sum(b.values()) for b in bags.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            df = sum(term in b for b in bags.values())
            for i, b in bags.items():
                if term in b:
                    m = 75 + (25 * sum(b.values()) * n) // total
                    scores[i] += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * b[term] // (1000 * b[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, block_bytes", [(ranked_search.CELLS, ranked_search.BLOCK_BYTES), (40, 200)])
def test_search_ranks_all_documents(spark, monkeypatch, cells, block_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    docs = [(i, " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 40)))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(30)] + [(300, None), (301, ""), (302, "...\n"), (303, "Été été ÉTÉ, don't"), (304, "w1 " * 30_000)]
    items = [(i, docs[i * 9][1] + ", w1 w1!") for i in range(12)] + [(50, "été ÉTÉ"), (51, None), (52, " ?"), (53, "unheard")]
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id bigint, text string, score double").repartition(5)
    searches = spark.createDataFrame(items + items[:3], "item_id bigint, text string")
    got = sorted(tuple(r) for r in ranked_search.top_documents(table, searches, 10).collect())
    assert got == plain_search(docs, items, 10)
    assert ranked_search.top_documents(table.limit(0), searches, 10).count() == 0
    assert ranked_search.top_documents(table, searches.limit(0), 10).count() == 0


RULES = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/y", "allow"), ("b.org", "/x/y", "block"), ("com", "", "allow")]


def test_the_longest_rule_counts(spark):
    urls = {
        "https://b.org/x/1?u=/": ("b.org", "/x/1", "b.org/x", "block"),
        "http://WWW.B.org/x/y/z#t": ("www.b.org", "/x/y/z", "b.org/x/y", "block"),
        "http://bb.org/x": ("bb.org", "/x", "org/", "allow"),
        "http://b.org": ("b.org", "", None, None),
        "http://com?a://b.org/x": ("com", "", "com", "allow"),
        "http:///x": ("", "/x", None, None),
        "b.org/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "page") for i, u in enumerate(urls)] * 2, "page_id bigint, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.with_rules(pages, rules).collect())
    assert got == sorted([(i, *want) for i, want in enumerate(urls.values())] * 2)
    for row in url_filter.judge(pages, rules).collect():
        assert row.verdict in ("allow", "block") and 0 <= row.p_block <= 1
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_urls_without_a_rule_are_judged_by_their_look(spark):
    rng = random.Random(4)

    def url(host, bad):
        tail = "&".join(f"p{i}={rng.randrange(10**9)}" for i in range(rng.randrange(3, 6))) if bad else rng.choice(["news", "about", "team"])
        return f"http://{host}/{'bad' if bad else 'good'}/{'?' if bad else ''}{tail}"

    rows = [(i, url(f"h{i % 7}.{'ruled' if i < 600 else 'other'}.net", i % 3 == 0)) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    rules = spark.createDataFrame([("ruled.net", "/bad", "block"), ("ruled.net", "/good", "allow")], "host string, path string, verdict string")
    got = url_filter.judge(pages, rules).where("rule IS NULL").collect()
    assert len(got) == 300
    assert sum((r.verdict == "block") == (r.page_id % 3 == 0) for r in got) >= 285
