"""Predicates over activity-log events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The page value that marks a song play, compared exactly (case and spaces matter).
PLAY_PAGE = "NextSong"
CANCEL_PAGE = "Cancellation Confirmation"


def is_play(page: str | Column = "page") -> Column:
    """True for a song play: page is exactly 'NextSong'.

    A null page gives null, which filters and conditional counts treat as
    false; the plain equality is pushed down to Parquet scans as a filter.
    """
    col = F.col(page) if isinstance(page, str) else page
    return col == F.lit(PLAY_PAGE)


def is_listener(user: str | Column = "userId") -> Column:
    """True for a signed-in listener: a non-null, non-empty user id (exact text)."""
    col = F.col(user) if isinstance(user, str) else user
    return col.isNotNull() & (col != F.lit(""))


def listener_id(user: str | Column = "userId") -> Column:
    """The user id when it names a listener, else null (for distinct counts)."""
    col = F.col(user) if isinstance(user, str) else user
    return F.when(is_listener(col), col)


def row_key(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart by ``columns``, for comparing rows without moving their texts.

    As in a grouping, null equals only null. Spark's hash passes over nulls, so where they stand is hashed as well.
    """
    cols = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *cols).alias(f"_key{seed}") for seed in (0, 1)]
