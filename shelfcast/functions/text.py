"""Cleaning and normalisation of manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    initcap,
    lit,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from shelfcast.settings import PLACEHOLDER_CATEGORIES

# Every character with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASE_PATTERN = r"\A\P{L}*+(?:\p{Lu}\p{Ll}*+(?:\P{L}++|\z))*+\z"
_LETTER_OR_NON_LETTER_RUN_PATTERN = r"\p{L}+|\P{L}+"


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return when(has_edge_chars_in_range(text, "!", "~"), text).otherwise(
        btrim(text, lit(WHITESPACE_CHARS))
    )


def has_edge_chars_in_range(text: Column, low: str, high: str) -> Column:
    """Check whether the first and last characters are both within an inclusive ASCII range.

    Most values are already clean, so this check lets them skip far costlier trims and regexes.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    return (
        (text >= low)
        & (text < chr(ord(high) + 1))
        & last_byte.between(low.encode(), high.encode())
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so `dry-bag 20l` becomes `Dry-Bag 20L`.

    `initcap` alone only treats spaces as word boundaries. Most labels are already in title case
    and skip the expensive tokenisation.
    """
    tokens = regexp_extract_all(text, lit(_LETTER_OR_NON_LETTER_RUN_PATTERN), 0)
    capitalised = transform(
        tokens,
        lambda token: when(token.rlike(r"\p{L}"), initcap(token)).otherwise(token),
    )
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        array_join(capitalised, "")
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is null or empty."""
    return text.isNull() | (text == "")


def is_bad_label(
    label: Column, placeholders: Sequence[str] = PLACEHOLDER_CATEGORIES
) -> Column:
    """Check whether a label is null, empty or a placeholder. Matching is case-sensitive."""
    return label.isNull() | label.isin("", *placeholders)
