"""playmart: a PySpark library for music-streaming listening data.

It turns a song catalog and an activity log into a Parquet star schema
(songs, artists, users, time and songplays), and answers questions over it:
who listens most, which artists were played in a year, how sessions look,
how clean the inputs are. Every builder is a DataFrame-to-DataFrame function
that runs on the caller's Spark session; the ``jobs`` module wires them to
tables stored under a root directory.
"""

__all__ = ["schemas", "session", "jobs"]
