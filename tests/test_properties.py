"""Property tests over generated inputs (one Spark job per generated batch)."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.durations import duration_seconds
from larder.functions.text import clean_text
from larder.operators import prices as P
from larder.schemas import PRICE_SCHEMA
from larder.sources.tables import jdbc_slices

FAST = settings(max_examples=8, deadline=None)


@FAST
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_cleaning_is_idempotent_and_ascii(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text(F.col("t"), True).alias("t"))
    twice = once.select(clean_text(F.col("t"), True).alias("t"))
    a, b = [r.t for r in once.collect()], [r.t for r in twice.collect()]
    assert a == b
    assert all(t and t.isascii() and "\n" not in t for t in a)


@FAST
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)), min_size=1, max_size=30))
def test_formatted_durations_parse_back(spark, parts):
    rows = []
    for d, h, m, s in parts:
        iso = "P" + (f"{d}D" if d else "") + f"T{h}H{m}M{s}S"
        words = f"{h} hours {m} mins {s} secs"
        clock = f"{h}:{m:02d}:{s:02d}"
        rows.append((iso, words, clock, d * 86400 + h * 3600 + m * 60 + s, h * 3600 + m * 60 + s))
    df = spark.createDataFrame(rows, "iso string, words string, clock string, full long, part long")
    got = df.select(
        duration_seconds(F.col("iso")).alias("iso"),
        duration_seconds(F.col("words")).alias("words"),
        duration_seconds(F.col("clock")).alias("clock"),
        "full",
        "part",
    ).collect()
    for r in got:
        assert (r.iso, r.words, r.clock) == (r.full, r.part, r.part)


price_rows = st.lists(
    st.tuples(
        st.sampled_from(["salt", "Salt", "salt ", "beef", None]),
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 3.0])),
        st.one_of(st.none(), st.integers(0, 4).map(lambda k: datetime(2024, 1, 1) + timedelta(days=k))),
        st.sampled_from([0, 0, 1, None, 2]),
    ),
    min_size=1,
    max_size=40,
)


@FAST
@given(price_rows)
def test_corrected_view_is_within_legacy_view(spark, rows):
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    fixed = sorted(map(tuple, P.latest_price(df).collect()), key=repr)
    coded = sorted(map(tuple, P.latest_price_as_coded(df).collect()), key=repr)
    remaining = list(coded)
    for row in fixed:
        assert row in remaining
        remaining.remove(row)
    extra = sum(r.n_extra for r in P.latest_price_mode_diff(df).collect())
    assert extra == len(coded) - len(fixed)


@FAST
@given(st.integers(-50, 50), st.integers(0, 200), st.integers(1, 9))
def test_jdbc_slices_cover_every_row_once(spark, lower, span, n):
    upper = lower + span
    df = spark.createDataFrame([(v,) for v in range(lower - 5, upper + 6)] + [(None,)], "c int")
    total = df.count()
    hits = sum(df.filter(p).count() for p in jdbc_slices("c", lower, upper, n))
    assert hits == total


@FAST
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 400)),
        min_size=1,
        max_size=60,
        unique=True,
    )
)
def test_neighbour_lookup_matches_plain_ordering(spark, pairs):
    from larder.operators.series import neighbour_in_order

    # Made-up series: key, position; buckets of 50 positions, some empty.
    rows = [(k, t, t * 10) for k, t in pairs]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    prev = neighbour_in_order(df, ["k"], ["t"], ["v"], F.floor(F.col("t") / 50))
    nxt = neighbour_in_order(df, ["k"], ["t"], ["v"], F.floor(F.col("t") / 50), "next", "next_")
    got_prev = {(r.k, r.t): (r.prev_t, r.prev_v) for r in prev.collect()}
    got_next = {(r.k, r.t): (r.next_t, r.next_v) for r in nxt.collect()}
    for key in {k for k, _ in pairs}:
        ts = sorted(t for k, t in pairs if k == key)
        for i, t in enumerate(ts):
            before = ts[i - 1] if i else None
            after = ts[i + 1] if i + 1 < len(ts) else None
            assert got_prev[(key, t)] == (before, None if before is None else before * 10)
            assert got_next[(key, t)] == (after, None if after is None else after * 10)


@FAST
@given(
    st.lists(
        st.tuples(st.sampled_from(["salt", "beef", "oil"]), st.sampled_from([0.5, 1.0, 1.0, 2.0, 3.0, 10.0])),
        min_size=1,
        max_size=40,
    )
)
def test_outlier_medians_match_python(spark, pairs):
    import statistics

    rows = [(k, p, datetime(2024, 1, 1) + timedelta(hours=i), 0) for i, (k, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    medians = {k: statistics.median([p for kk, p in pairs if kk == k]) for k in {k for k, _ in pairs}}
    want = sorted((k, p) for k, p in pairs if abs(p - medians[k]) > 0.5 * medians[k])
    got = P.price_outliers(df).collect()
    assert sorted((r.ingredient_name, r.price) for r in got) == want
    for r in got:
        assert r.median_price == medians[r.ingredient_name]


@FAST
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["salt", "beef"]),
            st.integers(0, 30),
            st.integers(0, 23),
            st.sampled_from([1.0, 2.0, 3.5, None]),
            st.sampled_from([0, 0, 1]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_daily_series_matches_brute_force(spark, items):
    from datetime import date

    start, end = date(2024, 1, 10), date(2024, 1, 20)
    rows = [(k, p, datetime(2024, 1, 1) + timedelta(days=d, hours=h), dl) for k, d, h, p, dl in items]
    df = spark.createDataFrame(rows, PRICE_SCHEMA)
    got = sorted((r.ingredient_name, r.day, r.close) for r in P.daily_price_series(df, start, end).collect())
    want = []
    for k in {r[0] for r in rows}:
        live = [(ts, p) for kk, p, ts, dl in rows if kk == k and dl == 0 and p is not None]
        day = start
        while day <= end:
            upto = [x for x in live if x[0].date() <= day]
            if upto:
                want.append((k, day, max(upto)[1]))
            day += timedelta(days=1)
    assert got == sorted(want)
