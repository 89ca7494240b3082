"""Validity rules for rating events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star range and the largest plausible epoch-seconds timestamp.
MIN_RATING = 1.0
MAX_RATING = 5.0
MAX_TS = 9_999_999_999


def is_valid_rating(rating: Column | str) -> Column:
    """Rating present, not NaN and from 1 to 5."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & ~F.isnan(r) & (r >= MIN_RATING) & (r <= MAX_RATING)


def valid_ts(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return t.isNotNull() & (t >= 0) & (t <= MAX_TS)


def valid_rating_condition(
    user: str = "user_id", item: str = "item_id", rating: str = "rating", ts: str = "ts"
) -> Column:
    """A rating event counts when both ids are present, the rating is in range and
    the timestamp is plausible epoch seconds."""
    return (
        F.col(user).isNotNull()
        & F.col(item).isNotNull()
        & is_valid_rating(rating)
        & valid_ts(ts)
    )
