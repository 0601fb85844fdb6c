"""Column functions on text: bundle words, districts, cuisines, tags, names.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of a lower-cased dish name that mark a bundle or set menu.
BUNDLE_WORDS = ("for ", "meal", "set", "persons", "deal", "family", "bundle", "feast", "combo", "dozen")


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """1 if the lower-cased text contains any of the words, else 0; null text gives 0."""
    lowered = F.lower(text)
    hit = F.lit(False)
    for word in words:
        hit = hit | lowered.contains(word)
    return F.coalesce(hit, F.lit(False)).cast("int")


def bundle_flag(item_name: Column) -> Column:
    """1 when a dish name reads like a bundle (substring match, case-insensitive)."""
    return contains_any(item_name, BUNDLE_WORDS)


def blank_to_null(text: Column) -> Column:
    """An empty string becomes null; nothing is trimmed."""
    return F.nullif(text, F.lit(""))


def district_number(district: Column) -> Column:
    """All digits of a postcode district joined into one number; null when there are none."""
    digits = F.regexp_replace(district, r"[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def district_area(district: Column) -> Column:
    """The district with every digit removed, so 'EC1A' gives 'ECA'."""
    return F.regexp_replace(district, r"[0-9]+", "")


def cuisine_pair(primary: Column, secondary: Column) -> Column:
    """Always two entries: the primary cuisine and the secondary one or ''."""
    return F.array(primary, F.coalesce(blank_to_null(secondary), F.lit("")))


def split_tags(text: Column) -> Column:
    """Comma-separated tags, each stripped of leading white space, with '-' and ' ' as '_'.

    A null text gives an empty list; an empty piece is the tag ''.
    """
    pieces = F.split(text, ",")
    cleaned = F.transform(pieces, lambda p: F.translate(F.regexp_replace(p, r"^\s+", ""), "- ", "__"))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def tag_counts(tags: Column) -> Column:
    """Array of (tag, tag_count) structs, one per distinct tag of the list."""
    return F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(t.alias("tag"), F.size(F.filter(tags, lambda x: x == t)).alias("tag_count")),
    )


def feature_name(text: Column) -> Column:
    """A learned feature name: lower-cased with spaces turned into '_' (dots survive)."""
    return F.translate(F.lower(text), " ", "_")


def feature_name_py(text: str) -> str:
    """Python twin of ``feature_name`` for fixed names."""
    return text.lower().replace(" ", "_")
