"""Item text and tokenisation expressions for the content index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_title(title: Column | str) -> Column:
    """Lower-case the title (null as '') and delete every char but a-z, 0-9, space."""
    title = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(F.lower(F.coalesce(title, F.lit(""))), "[^a-z0-9 ]", "")


def item_text(genre_str: Column | str, title: Column | str) -> Column:
    """Genre string, a space, then the cleaned title."""
    genre_str = F.col(genre_str) if isinstance(genre_str, str) else genre_str
    return F.concat(F.coalesce(genre_str, F.lit("")), F.lit(" "), clean_title(title))


def split_tokens(text: Column | str) -> Column:
    """Lower-case and split at each single whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, which is
    how a Java ``String.split`` (and so MLlib's ``Tokenizer``) behaves.  Text of
    only whitespace has no tokens; the empty string is one empty token.
    """
    text = F.col(text) if isinstance(text, str) else text
    low = F.lower(text)
    stripped = F.regexp_replace(low, r"\s+$", "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\s", -1))
    )
