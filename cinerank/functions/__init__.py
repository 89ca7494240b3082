"""Column expressions shared by the operators (all built-in Spark functions)."""

from cinerank.functions.genres import GENRES, genre_list, genre_string
from cinerank.functions.text import clean_title, item_text, split_tokens
from cinerank.functions.validity import (
    MAX_TS,
    is_valid_rating,
    valid_rating_condition,
)

__all__ = [
    "GENRES",
    "MAX_TS",
    "clean_title",
    "genre_list",
    "genre_string",
    "is_valid_rating",
    "split_tokens",
    "valid_rating_condition",
]
