"""Tokenisation shared by the index and the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept (never null)."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def document_text(title: Column, selftext: Column) -> Column:
    """Title, a space and the body; a null part counts as empty."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(selftext, F.lit("")))
