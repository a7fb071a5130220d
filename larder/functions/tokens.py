"""Ingredient tokens and ingredient-word matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: anything but an ASCII letter, digit,
# hyphen, slash or apostrophe.
TOKEN_SEPARATOR = r"[^a-z0-9/'\-]+"
# A trailing possessive or apostrophe dropped from each piece.
TOKEN_TAIL = r"('s|')$"
HAS_ALNUM = r"[a-z0-9]"


def ingredient_tokens(c: Column) -> Column:
    """Distinct lower-case tokens of a text, in order of first appearance.

    'Ground Beef, browned' gives [ground, beef, browned]; 'beef-flavored'
    stays one token; 'stock (BEEF)' gives [stock, beef].
    """
    pieces = F.split(F.lower(c), TOKEN_SEPARATOR)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, TOKEN_TAIL, ""))
    kept = F.filter(trimmed, lambda p: p.rlike(HAS_ALNUM))
    return F.array_distinct(kept)


def mentions(tokens: Column, target: str) -> Column:
    """True if the lower-cased target word is one of the tokens.

    A target containing a separator (such as a space) can never match.
    """
    return F.array_contains(tokens, target.lower())
