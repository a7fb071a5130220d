"""Ingredient names that split one ingredient's history across spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Names that are in normal form as they stand: ASCII without capitals, words parted by one space.
PLAIN = r"^[!-@\[-~]+(?: [!-@\[-~]+)*\z"
#: Names whose normal form is empty: only white space and the characters that NFKC turns into a space.
BLANK = r"^[\s\u00A0\u2000-\u200A\u202F\u205F\u3000]*\z"


@pandas_udf(StringType())
def nfkc(names: pd.Series) -> pd.Series:
    """Unicode NFKC form of each name (a no-break space becomes a space)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s))


def normal_form(name_col: str = "ingredient_name"):
    """NFKC, outer white space removed, inner runs made one space, lower case.

    Plain names skip all of that, so that Python works on the few others only.
    """
    name = F.col(name_col)
    plain = name.rlike(PLAIN)
    folded = nfkc(F.when(~plain, name))
    trimmed = F.regexp_replace(folded, r"^\s+|\s+$", "")
    return F.when(plain, name).otherwise(F.lower(F.regexp_replace(trimmed, r"\s+", " ")))


def name_variants(prices: DataFrame, name_col: str = "ingredient_name") -> DataFrame:
    """Normal forms with two or more distinct raw names, the sorted names and their rows.

    Rows are first counted per raw name (a partial aggregate), so the Python
    normalisation runs once per distinct name, not once per row.
    """
    per_name = (
        prices.filter(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    normed = per_name.withColumn("norm_name", normal_form(name_col))
    grouped = normed.groupBy("norm_name").agg(
        F.array_sort(F.collect_list(name_col)).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.filter(F.size("variants") >= 2)
