"""Genre flags to genre labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 catalog genre labels, in the order of the genre flag positions.
GENRES = [
    "unknown", "Action", "Adventure", "Animation", "Children's",
    "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Film-Noir", "Horror", "Musical", "Mystery", "Romance",
    "Sci-Fi", "Thriller", "War", "Western",
]


def genre_list(flags: Column | str, labels: list[str] = GENRES) -> Column:
    """Labels whose flag position holds exactly 1, in flag order; ``[]`` for none.

    A null array, a null element, any value other than 1 and positions past the
    label list add nothing.  ``get`` returns null out of range, so no ANSI error.
    """
    flags = F.col(flags) if isinstance(flags, str) else flags
    picks = [F.when(F.get(flags, i) == 1, F.lit(name)) for i, name in enumerate(labels)]
    return F.array_compact(F.array(*picks))


def genre_string(genres: Column | str, sep: str = "|") -> Column:
    """Genre labels joined by ``sep``; ``''`` when there are none."""
    genres = F.col(genres) if isinstance(genres, str) else genres
    return F.coalesce(F.array_join(genres, sep), F.lit(""))
