"""Decoding and classifying recipe feed lines.

A feed line is *blank* (empty or white space only), *valid* (one JSON object
whose six required fields are present and non-null) or *invalid*.  Invalid
lines carry the first reason found: ``malformed_json`` when the line is not one
JSON object, else ``missing:<field>``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from larder.functions.text import clean_text, is_blank
from larder.schemas import END_MARK, FEED_SCHEMA, REQUIRED_FIELDS

_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_line(line: Column) -> Column:
    """The line's object with all fields as text, followed by the end mark.

    The decoder stops where a value ends and would miss text after it.  Put into one
    array with the mark, a line that is more or less than one value either breaks the
    array or moves the mark.
    """
    marked = F.concat(F.lit("["), line, F.lit(f',{{"{END_MARK}":"1"}}]'))
    return F.from_json(marked, ArrayType(FEED_SCHEMA), _STRICT_JSON)


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def objects_in(text: str) -> list[str]:
    """The JSON objects of a text, from its first brace on, up to one that is not complete."""
    # Numbers stay text, however long they are.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_number)
    found, at = [], text.find("{")
    while at >= 0:
        try:
            _, end = decoder.raw_decode(text, at)
        except (ValueError, RecursionError):
            break
        found.append(text[at:end])
        at = text.find("{", end)
    return found


@F.pandas_udf(ArrayType(StringType()))
def json_objects(texts: pd.Series) -> pd.Series:
    """:func:`objects_in` for each text."""
    return texts.map(objects_in)


def _reject_reason(rec: Column, blank: Column) -> Column:
    reason = F.when(blank, F.lit(None).cast("string")).when(rec.isNull(), "malformed_json")
    for field in REQUIRED_FIELDS:
        reason = reason.when(rec[field].isNull(), f"missing:{field}")
    return reason


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rec`` (decoded struct), ``status`` and ``reason`` to feed lines.

    ``status`` is 'blank', 'valid' or 'invalid'; ``reason`` is set for invalid
    lines only.  A NULL line counts as blank.
    """
    line = F.col(line_col)
    blank = line.isNull() | is_blank(line)
    # The decoded record comes out of a one-element generator: the optimizer
    # cannot push filters on its fields below a generator, so each line is
    # parsed exactly once instead of once per field a later filter tests.
    decoded = F.explode(F.array(F.when(~blank, decode_line(line)))).alias("decoded")
    both = F.col("decoded")
    one_object = (F.size(both) == 2) & (F.element_at(both, 2)[END_MARK] == "1")
    rec = F.when(one_object, F.element_at(both, 1).dropFields(END_MARK))
    with_rec = lines.select("*", decoded).select(*lines.columns, rec.alias("rec"))
    rec = F.col("rec")
    reason = _reject_reason(rec, line.isNull() | is_blank(line))
    status = (
        F.when(line.isNull() | is_blank(line), "blank")
        .when(reason.isNull(), "valid")
        .otherwise("invalid")
    )
    return with_rec.withColumn("reason", reason).withColumn("status", status)


def cleaned_ingredients(newline: str = " ") -> Column:
    """Cleaned ingredients text of a decoded record ``rec``."""
    return clean_text(F.col("rec")["ingredients"], multiline=True, newline=newline)


def cleaned_fields(newline: str = " ") -> list[Column]:
    """Cleaned text fields of a valid decoded record ``rec``.

    Non-ASCII characters are deleted; in ingredients and description each LF
    becomes ``newline`` (a space by default, '' to delete it as the legacy
    loader did); an empty value becomes '-'.
    """
    rec = F.col("rec")
    return [
        clean_text(rec["name"]).alias("name"),
        clean_text(rec["url"]).alias("url"),
        clean_text(rec["image"]).alias("image"),
        clean_text(rec["recipeYield"]).alias("recipe_yield"),
        cleaned_ingredients(newline).alias("ingredients"),
        clean_text(rec["description"], multiline=True, newline=newline).alias("description"),
        rec["prepTime"].alias("prep_text"),
        rec["cookTime"].alias("cook_text"),
        rec["datePublished"].alias("date_published"),
    ]


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all JSON-lines files under a path as raw lines with their file path and landing time.

    Use this when the feed arrives as files instead of a landed-lines table.
    ``line_id`` and ``line_no`` are not known for raw files and are NULL.
    """
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )
