"""Quantity, unit and item of one ingredient's text, such as ``1 1/2 cups of rice, rinsed``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("cup", "tbsp", "tsp", "lb", "oz", "g", "kg", "ml", "l", "can", "clove", "slice", "pinch", "handful")
FRACTIONS = {"½": 1 / 2, "¼": 1 / 4, "¾": 3 / 4, "⅓": 1 / 3, "⅔": 2 / 3, "⅛": 1 / 8}

_SPACE = r"[ \t\r]"
_SIGN = "[" + "".join(FRACTIONS) + "]"
# A whole number before a fraction needs a space only if the fraction has digits: 11/2 is one fraction.
QUANTITY_PATTERN = (
    rf"^(?:(?:([0-9]+){_SPACE}+)?([0-9]+)/([0-9]+)|([0-9]+)?{_SPACE}*({_SIGN})|([0-9]+(?:\.[0-9]+)?))"
)


def ingredient_parts(text: Column) -> list[Column]:
    """``quantity``, ``unit`` and ``item`` of trimmed text; what it lacks is NULL."""
    groups = [F.regexp_extract(text, QUANTITY_PATTERN, i) for i in range(1, 7)]
    sign = groups[4]
    # Most groups are empty, and a failed cast costs far more than this test.
    whole, top, bottom, before, _, plain = (F.when(group != "", group.try_cast("double")) for group in groups)
    signs = F.create_map(*[F.lit(x) for pair in FRACTIONS.items() for x in pair])
    zero = F.lit(0.0)
    quantity = F.coalesce(
        F.coalesce(whole, zero) + F.try_divide(top, bottom), F.coalesce(before, zero) + signs[sign], plain
    )
    rest = F.regexp_replace(text, QUANTITY_PATTERN, "")
    rest = F.btrim(rest, F.lit(" \t\r"))
    word = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^ \t\r,]+)", 1)), "s$", "")
    unit = F.when(word.isin(*UNITS), word)
    after = F.regexp_replace(rest, rf"^[^ \t\r,]+(?:{_SPACE}+(?i:of)(?=[ \t\r,]|$))?", "")
    item = F.lower(F.btrim(F.substring_index(F.when(unit.isNotNull(), after).otherwise(rest), ",", 1), F.lit(" \t\r")))
    return [quantity.alias("quantity"), unit.alias("unit"), F.nullif(item, F.lit("")).alias("item")]
