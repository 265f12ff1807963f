"""Declared schemas of the inputs and of the star-schema tables.

Schemas are declared rather than inferred: inference costs an extra pass over
the input, changes with the data (a JSON integer read as a string one day and a
long the next) and cannot load an empty table.
"""

from __future__ import annotations

from pyspark.sql import types as T

__all__ = ["T"]

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One catalog record as delivered in a song file.
CATALOG = struct(
    ("song_id", S), ("title", S), ("duration", D), ("year", L), ("artist_id", S),
    ("artist_name", S), ("artist_location", S), ("artist_latitude", D),
    ("artist_longitude", D), ("num_songs", L),
)

# One activity-log event, with the file that delivered it.
EVENT = struct(
    ("ts", L), ("userId", S), ("sessionId", L), ("itemInSession", L), ("page", S),
    ("auth", S), ("method", S), ("status", L), ("level", S), ("firstName", S),
    ("lastName", S), ("gender", S), ("location", S), ("userAgent", S),
    ("registration", D), ("song", S), ("artist", S), ("length", D), ("source_file", S),
)
EVENT_COLUMNS = [f.name for f in EVENT.fields]
EVENT_CONTENT_COLUMNS = [c for c in EVENT_COLUMNS if c != "source_file"]

# JSON kinds of the known keys of a catalog line and of a log line.
CATALOG_JSON_KINDS = {
    "song_id": "string", "title": "string", "artist_id": "string",
    "artist_name": "string", "artist_location": "string",
    "duration": "number", "artist_latitude": "number", "artist_longitude": "number",
    "year": "integer", "num_songs": "integer",
}
LOG_JSON_KINDS = {
    "artist": "string", "auth": "string", "firstName": "string", "gender": "string",
    "lastName": "string", "level": "string", "location": "string", "method": "string",
    "page": "string", "song": "string", "userAgent": "string", "userId": "string",
    "itemInSession": "integer", "sessionId": "integer", "status": "integer", "ts": "integer",
    "length": "number", "registration": "number",
}
KIND_TYPES = {"string": S, "integer": L, "number": D}

# Parsed catalog line: the ten known keys, then the delivering file.
SCANNED_CATALOG = struct(*[(f.name, f.dataType) for f in CATALOG.fields], ("file_path", S))
# Parsed log line: file and line number, then the known keys in name order.
SCANNED_LOG = struct(("file_path", S), ("line_no", L),
                     *[(k, KIND_TYPES[v]) for k, v in sorted(LOG_JSON_KINDS.items())])

# Star-schema tables, columns in the order they are built.
SONGS = struct(("song_id", S), ("duration", D), ("artist_id", S), ("year", L), ("title", S))
ARTISTS = struct(("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
                 ("artist_location", S), ("artist_name", S), ("year", L), ("num_songs", L))
USERS = struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
TIME = struct(("ts", L), ("start_time", TS), ("hour", I), ("day", I), ("week", I),
              ("month", I), ("year", I), ("weekday", I))
SONGPLAYS = struct(("start_time", TS), ("user_id", S), ("level", S), ("song_id", S),
                   ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S),
                   ("year", I), ("month", I))

# How each star table is stored.
STAR_TABLES = {
    "songs": (SONGS, ["year", "artist_id"]),
    "artists": (ARTISTS, []),
    "users": (USERS, []),
    "time": (TIME, ["year", "month"]),
    "songplays": (SONGPLAYS, ["year", "month"]),
}


def ddl(schema: T.StructType) -> str:
    """Schema as 'name:type' pairs joined by ',' (simple type names)."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)
