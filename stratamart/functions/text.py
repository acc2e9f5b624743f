"""Text expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    when,
)


def normalize_text(text_col: str) -> Column:
    """Trim and lowercase a text column, converting empty results to null."""
    return nullif(lower(trim(text_col)), lit(""))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the given order, or '' if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def last_word(text_col: str) -> Column:
    """Return the last word in lowercase, or '' if there is none. For an item name, this is the item type."""
    return coalesce(
        regexp_extract(
            lower(text_col), r"(?<![\p{L}\p{M}])([\p{L}\p{M}]++)[^\p{L}]*+\z", 1
        ),
        lit(""),
    )
