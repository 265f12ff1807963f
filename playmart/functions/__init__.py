"""Column-level helpers: event predicates, UTC calendar parts, text forms.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; only Unicode normalization needs a vectorized pandas UDF.
"""

from playmart.functions.events import is_listener, is_play, listener_id, PLAY_PAGE
from playmart.functions.time import (
    file_date, monday_of, ms_to_timestamp, utc_date, utc_hour, utc_month, utc_year,
)

__all__ = [
    "PLAY_PAGE", "is_play", "is_listener", "listener_id",
    "ms_to_timestamp", "utc_date", "utc_hour", "utc_month", "utc_year", "file_date", "monday_of",
]
