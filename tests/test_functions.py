"""Table-driven cases for the column expressions, in both cleaning modes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from larder.functions.difficulty import difficulty, difficulty_as_coded, stored_time_as_coded
from larder.functions.durations import duration_seconds, duration_seconds_as_coded
from larder.functions.text import clean_text
from larder.functions.tokens import ingredient_tokens, mentions

# (ingredients, matches as coded, matches as intended)
MATCH_CASES = [
    ("1 pound Ground Beef", True, True),
    ("2 cups beef broth\n1 onion", True, True),
    ("1 lb beef\n2 eggs", False, True),
    ("salt\nBeef stock", False, True),
    ("1 beefsteak tomato", False, False),
    ("beef, cubed", True, True),
    ("stock (BEEF)", True, True),
    ("beef-flavored bouillon", False, False),
    ("½ jalapeño", False, False),
    ("", False, False),
    ("salt " * 110 + "beef", True, True),
    ("corned beef.", True, True),
    ("roast-beef", False, False),
    ("chef's beef; salt", True, True),
]


@pytest.mark.parametrize("text,as_coded,intended", MATCH_CASES)
def test_beef_match(spark, text, as_coded, intended):
    df = spark.createDataFrame([(text,)], "ingredients string")
    row = df.select(
        mentions(ingredient_tokens(clean_text(F.col("ingredients"), True, "")), "beef").alias("c"),
        mentions(ingredient_tokens(clean_text(F.col("ingredients"), True, " ")), "beef").alias("i"),
        mentions(ingredient_tokens(F.col("ingredients")), "BEEF").alias("upper_target"),
        mentions(ingredient_tokens(F.col("ingredients")), "ground beef").alias("two_words"),
    ).first()
    assert row.c is as_coded
    assert row.i is intended
    assert row.two_words is False


def test_tokens_of_examples(spark):
    df = spark.createDataFrame(
        [("Ground Beef, browned",), ("beef-flavored",), ("stock (BEEF)",), ("Chef's knife' it''",)],
        "t string",
    )
    got = [r.tok for r in df.select(ingredient_tokens(F.col("t")).alias("tok")).collect()]
    assert got == [["ground", "beef", "browned"], ["beef-flavored"], ["stock", "beef"], ["chef", "knife", "it'"]]


def test_cleaning_is_idempotent_and_ascii(spark):
    df = spark.createDataFrame([("½ jalapeño\ncrème",), ("",), ("   ",), ("é",)], "t string")
    once = df.select(clean_text(F.col("t"), True).alias("t"))
    twice = once.select(clean_text(F.col("t"), True).alias("t"))
    assert [r.t for r in once.collect()] == [" jalapeo crme", "-", "   ", "-"]
    assert once.collect() == twice.collect()


# (text, as coded, intended)
DURATION_CASES = [
    ("PT10M", 600, 600),
    ("", -1, None),
    (None, -1, None),
    ("PT20M", 1200, 1200),
    ("PT1H", 3600, 3600),
    ("PT1H30M", 5400, 5400),
    ("PT", None, None),
    ("PT0S", 0, 0),
    ("PT6M", 360, 360),
    ("PT0.75H", 2700, 2700),
    ("P1DT2H", None, 93600),
    ("1 hr 15 mins", 4500, 4500),
    ("1:30", 90, 90),
    ("45 minutes", 2700, 2700),
    ("  pt1h  ", None, 3600),
    ("P2W", None, 1209600),
    ("PT4.1H", 14760, 14760),
    ("1:02:03", 3723, 3723),
    ("soon", None, None),
    ("P1DT", None, 86400),
    ("P1DT30", None, None),
    ("15 mins 1 hr", None, 4500),
    ("30s, 1.5 m 2 hours", None, 7320),
    ("1 hr 1 hr", None, 7200),
    ("1 hr 20", None, None),
    ("1 month", None, None),
    ("1:5:30", None, None),
    ("90:05", 5405, 5405),
    ("1:2", None, None),
]


@pytest.mark.parametrize("text,as_coded,intended", DURATION_CASES)
def test_durations(spark, text, as_coded, intended):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        duration_seconds_as_coded(F.col("t")).alias("c"), duration_seconds(F.col("t")).alias("i")
    ).first()
    assert row.c == as_coded
    assert row.i == intended


# (prep, cook, as coded, stored prep, stored cook, intended)
DIFFICULTY_CASES = [
    ("PT6M", "PT10M", "UNKNOWN", 360, 600, "EASY"),
    ("PT10M", "PT20M", "UNKNOWN", 600, 1200, "MEDIUM"),
    ("PT30M", "PT30M", "UNKNOWN", 1800, 1800, "MEDIUM"),
    ("PT1H", "PT1S", "UNKNOWN", 3600, 1, "HARD"),
    ("PT0S", "PT0S", "UNKNOWN", 0, 0, "EASY"),
    ("", "PT1S", "UNKNOWN", -1, 1, "UNKNOWN"),
    ("", "PT30M1S", "EASY", -1, 1801, "UNKNOWN"),
    ("", "PT30M2S", "MEDIUM", -1, 1802, "UNKNOWN"),
    ("PT1H1S", "", "MEDIUM", 3601, -1, "UNKNOWN"),
    ("PT1H2S", "", "HARD", 3602, -1, "UNKNOWN"),
    ("", "", "UNKNOWN", -1, -1, "UNKNOWN"),
    ("PT", "", "UNKNOWN", 0, -1, "UNKNOWN"),
    ("PT", "PT10M", "UNKNOWN", None, 600, "UNKNOWN"),
]


@pytest.mark.parametrize("prep,cook,as_coded,sp,sc,intended", DIFFICULTY_CASES)
def test_difficulty(spark, prep, cook, as_coded, sp, sc, intended):
    df = spark.createDataFrame([(prep, cook)], "p string, c string")
    c_p, c_c = duration_seconds_as_coded(F.col("p")), duration_seconds_as_coded(F.col("c"))
    i_p, i_c = duration_seconds(F.col("p")), duration_seconds(F.col("c"))
    row = df.select(
        difficulty_as_coded(c_p, c_c).alias("c"),
        stored_time_as_coded(c_p, c_c).alias("sp"),
        stored_time_as_coded(c_c, c_p).alias("sc"),
        difficulty(i_p, i_c).alias("i"),
    ).first()
    assert (row.c, row.sp, row.sc, row.i) == (as_coded, sp, sc, intended)


def test_difficulty_boundaries(spark):
    df = spark.createDataFrame([(0, 0), (0, 1799), (0, 1800), (1800, 1800), (3600, 1), (None, 1)], "p int, c int")
    got = [r.d for r in df.select(difficulty(F.col("p"), F.col("c")).alias("d")).collect()]
    assert got == ["EASY", "EASY", "MEDIUM", "MEDIUM", "HARD", "UNKNOWN"]


def test_execution_stamp_format(spark):
    from larder.operators.recipes import execution_stamp

    row = spark.range(1).select(execution_stamp(datetime(2024, 1, 1, 5, 6, 7)).alias("s")).first()
    assert row.s == "2024-01-01 05:06:07"
