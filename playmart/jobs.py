"""Runnable jobs: each takes a SparkSession and the root folder of the input
tables, and returns the job's result as a DataFrame.

Inputs are read from ``<root>/<table>.parquet`` (``song_records``,
``listen_events``, ``song_json``, ``log_json``). Jobs that write tables put them
in a fresh folder under the session's ``spark.checkpoint.dir`` and return what
was read back from storage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import (
    activity, append, canonical, co_listening, concurrency, listeners, load, matching, models, overlap, primitives, publish,
    quality, reports, sessions, sketches, star, users,
)
from playmart.session import work_dir
from playmart.schemas import CATALOG_JSON_KINDS, LOG_JSON_KINDS
from playmart.sources.json_lines import json_field_profile, parse_catalog_lines, parse_log_lines, schema_comparison
from playmart.sources.lake import read_star_table, read_table, write_star_table, write_table
from playmart.sources.tables import read_input


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "song_records")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "listen_events")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = work_dir(spark, name)
    write_star_table(df, out, name)
    return read_star_table(spark, out, name)


# Star-schema builders -------------------------------------------------------

def plays(spark: SparkSession, root: str) -> DataFrame:
    """Song-play events of the log, every column kept."""
    return star.plays(_events(spark, root))


def songs_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the songs table (partitioned by year, artist_id); read it back."""
    return _written(spark, star.songs_table(_catalog(spark, root)), "songs")


def artists_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the artists table (unpartitioned); read it back."""
    return _written(spark, star.artists_table(_catalog(spark, root)), "artists")


def one_row_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """One representative catalog row per artist id."""
    return star.one_row_per_artist(_catalog(spark, root))


def users_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the users table (unpartitioned); read it back."""
    return _written(spark, star.users_table(_events(spark, root)), "users")


def time_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the time table (partitioned by year, month); read it back."""
    return _written(spark, star.time_table(_events(spark, root)), "time")


def time_table_literal(spark: SparkSession, root: str) -> DataFrame:
    """The time table with the hour taken from the calendar date (always 0)."""
    return star.time_table(_events(spark, root), hour_from="date")


def songplays_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the songplays fact (partitioned by year, month); read it back."""
    return _written(spark, _songplays(spark, root), "songplays")


def _songplays(spark: SparkSession, root: str) -> DataFrame:
    return star.songplays_table(_events(spark, root), _catalog(spark, root))


# Analyses over the star schema ----------------------------------------------

def enriched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every play with its song columns and one row of its artist."""
    return _enriched(_catalog(spark, root), _events(spark, root))


def _enriched(catalog: DataFrame, events: DataFrame) -> DataFrame:
    return reports.enriched_plays(star.songplays_table(events, catalog), star.songs_table(catalog),
                                  star.one_row_per_artist(catalog),
                                  hot_songs=reports.hot_ids(events, catalog, "song_id"),
                                  hot_artists=reports.hot_ids(events, catalog, "artist_id"))


def artists_played_in_year(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Artist name of every wide-table row played in ``year``.

    The play year is a function of ts, so the year becomes a ts range that
    the Parquet scan can use to skip row groups before any join.
    """
    events = _events(spark, root).where(reports.ts_in_year("ts", year))
    return reports.artists_played_in_year(_enriched(_catalog(spark, root), events), year)


def _plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    return reports.plays_per_user_from_log(_events(spark, root), _catalog(spark, root))


def plays_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Wide-table rows per user id, most active first, the null user included."""
    return _plays_per_user(spark, root)


def plays_per_user_literal(spark: SparkSession, root: str) -> DataFrame:
    """Per-user counts as a self-comparing artist join reports them."""
    return reports.plays_per_user_literal(_plays_per_user(spark, root), _catalog(spark, root))


def top_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Users by play count, with names: who listens most."""
    return reports.top_listeners(_plays_per_user(spark, root),
                                 star.users_table(_events(spark, root)))


def top_listeners_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most active listeners with names."""
    return reports.top_listeners_k(_plays_per_user(spark, root),
                                   star.users_table(_events(spark, root)), k)


def top_listener_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users by play count with every users column, one row per level."""
    return reports.top_listener_profiles(_plays_per_user(spark, root),
                                         star.users_table(_events(spark, root)))


def songs_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """A small repeatable preview of the songs table."""
    return reports.songs_preview(star.songs_table(_catalog(spark, root)), n)


# Listening activity -----------------------------------------------------------

def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC date: active listeners (any page), plays and events."""
    return activity.daily_active_users(_events(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: active and paying listeners, and plays."""
    return activity.monthly_active_users(_events(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC hour of day."""
    return activity.plays_by_hour(_events(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per weekday (Sunday=1)."""
    return activity.plays_by_weekday(_events(spark, root))


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per month and subscription level."""
    return activity.plays_by_level_month(_events(spark, root))


def listening_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Listening time, plays and distinct tracks per user id."""
    return activity.listening_time_per_user(_events(spark, root))


def plays_by_user_location(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and seconds per user location."""
    return activity.plays_by_user_location(_events(spark, root))


def plays_by_user_agent(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and share per user-agent string."""
    return activity.plays_by_user_agent(_events(spark, root))


def error_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of events that are errors."""
    return activity.error_rate_daily(_events(spark, root))


def repeat_listens(spark: SparkSession, root: str, min_plays: int = 5) -> DataFrame:
    """Songs each listener plays at least ``min_plays`` times."""
    return activity.repeat_listens(_events(spark, root), min_plays)


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """Matched songs ranked by plays."""
    return activity.top_songs_from_log(_events(spark, root), _catalog(spark, root))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Matched artists ranked by plays, with listeners."""
    return activity.top_artists_from_log(_events(spark, root), _catalog(spark, root))


def monthly_top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most played matched songs of each month."""
    return activity.monthly_top_songs_from_log(_events(spark, root), _catalog(spark, root), k)


def artist_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's share of a month's matched plays."""
    return activity.artist_share_monthly_from_log(_events(spark, root), _catalog(spark, root))


# Catalog matching ---------------------------------------------------------------

def catalog_match_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of plays per day that find a catalog record."""
    return matching.catalog_match_rate_daily(_events(spark, root), _catalog(spark, root))


def unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Played songs with no catalog record, most played first."""
    return matching.unmatched_plays(_events(spark, root), _catalog(spark, root))


def near_miss_matches(spark: SparkSession, root: str) -> DataFrame:
    """Plays missing the catalog only by case, spaces, Unicode form or a tiny length gap."""
    return matching.near_miss_matches(_events(spark, root), _catalog(spark, root))


def plays_by_release_decade(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays by release decade of the matched record."""
    return activity.plays_by_release_decade_from_log(_events(spark, root), _catalog(spark, root))


# Sessions and listener histories -------------------------------------------------

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening session: who, when, how long, how many plays."""
    return sessions.session_summary(_events(spark, root))


def session_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions that go from the upgrade page to submitting an upgrade, per month and level."""
    return sessions.session_funnel_conversion(_events(spark, root))


def sessions_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, plays per session and active days per listener."""
    return sessions.sessions_per_user(_events(spark, root))


def skipped_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays cut short by the session's next event, per listener."""
    return sessions.skipped_plays(_events(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive page pairs within sessions."""
    return sessions.page_transitions(_events(spark, root))


def level_changes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Upgrades and downgrades per month."""
    return sessions.level_changes_monthly(_events(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of new listeners and their activity in later weeks."""
    return sessions.weekly_retention_cohorts(_events(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who cancelled, with their activity before cancelling."""
    return sessions.churned_users(_events(spark, root))


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's level history, one row per continuous period, merged month by month."""
    return users.stored_level_history(_events(spark, root))


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """One current row per listener, from the latest event, upserted month by month."""
    return users.stored_current_users(_events(spark, root))


# Data quality -----------------------------------------------------------------

def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records breaking each data-quality rule."""
    return quality.catalog_quality_report(_catalog(spark, root))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Log events breaking each data-quality rule."""
    return quality.log_quality_report(_events(spark, root))


def catalog_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Song ids held by several catalog records, with how they differ."""
    return quality.catalog_duplicate_ids(_catalog(spark, root))


def catalog_ambiguous_matches(spark: SparkSession, root: str) -> DataFrame:
    """Catalog match keys held by several records, with the plays they multiply."""
    return quality.catalog_ambiguous_matches(_catalog(spark, root), _events(spark, root))


def dedup_log_events(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each log event, from its earliest delivery."""
    return quality.dedup_log_events(_events(spark, root))


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """How late events arrive: file date against event date."""
    return quality.late_events_report(_events(spark, root))


# JSON deliveries and loads --------------------------------------------------------

def _song_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "song_json")


def _log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "log_json")


def scan_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog records parsed from song-file JSON lines, with their file path."""
    good, _ = parse_catalog_lines(_song_lines(spark, root))
    return good


def scan_log_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed log records parsed from JSON lines, with file path and line number."""
    good, _ = parse_log_lines(_log_lines(spark, root))
    return good


def log_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that are blank, not one JSON object, or mistyped; written to a quarantine folder."""
    _, bad = parse_log_lines(_log_lines(spark, root))
    out = work_dir(spark, "quarantine")
    write_table(bad, out)
    return read_table(spark, out, load.LOG_REJECT)


def log_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Presence, nulls and value kinds of each top-level key of the log JSON."""
    return json_field_profile(_log_lines(spark, root))


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the catalog JSON into songs and artists; report rows written."""
    report, _ = load.catalog_load(spark, _song_lines(spark, root), work_dir(spark, "catalog_load"))
    return report


def log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the log JSON into users, time and songplays; report rows written."""
    out = work_dir(spark, "log_load")
    records, _ = load.stage_catalog_lines(spark, _song_lines(spark, root), out)
    return load.log_load(spark, _log_lines(spark, root), records, out)


def full_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all five tables from the JSON deliveries; report rows written."""
    return load.full_load(spark, _song_lines(spark, root), _log_lines(spark, root),
                          work_dir(spark, "full_load"))


def daily_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Load the log one delivery date at a time into users, time and songplays."""
    out = work_dir(spark, "daily_append")
    records, _ = load.stage_catalog_lines(spark, _song_lines(spark, root), out)
    return append.daily_log_append(spark, _log_lines(spark, root), records, out)


def star_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the five star tables from the typed catalog and log; report rows written."""
    return load.star_load(spark, _catalog(spark, root), _events(spark, root), work_dir(spark, "star_load"))


def star_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the five star tables and read them back with declared schemas."""
    return load.star_roundtrip(spark, _catalog(spark, root), _events(spark, root),
                               work_dir(spark, "star_roundtrip"))


# Approximate answers ---------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily events and an HLL estimate of active listeners."""
    return sketches.approx_daily_active_users(_events(spark, root))


def approx_listeners_per_track(spark: SparkSession, root: str) -> DataFrame:
    """Exact plays and estimated distinct listeners per track."""
    return sketches.approx_listeners_per_track(_events(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length in minutes."""
    return sketches.approx_session_length_quantiles(_events(spark, root))


def approx_top_tracks(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Heavily played tracks with approximate play counts, in one pass."""
    return sketches.approx_top_tracks(_events(spark, root), support)


def sample_plays(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable random sample of plays."""
    return sketches.sample_plays(_events(spark, root), fraction, seed)


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per listener, plays grouped into sessions split by 30 minutes of silence."""
    return sessions.listening_sessions(_events(spark, root))


# Models --------------------------------------------------------------------------

def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn scores for every listener; the model and its held-out AUC are saved."""
    out = work_dir(spark, "churn_model")
    scores, auc = models.churn_prediction(_events(spark, root), f"{out}/model", f"{out}/scores")
    _save_metric(spark, f"{out}/metrics", "held_out_auc", auc)
    return scores


def upgrade_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade scores for listeners first seen free; the model and its held-out AUC are saved."""
    out = work_dir(spark, "upgrade_model")
    scores, auc = models.upgrade_prediction(_events(spark, root), f"{out}/model", f"{out}/scores")
    _save_metric(spark, f"{out}/metrics", "held_out_auc", auc)
    return scores


def _save_metric(spark: SparkSession, path: str, name: str, value) -> None:
    spark.createDataFrame([(name, None if value is None else float(value))],
                          "metric string, value double").write.mode("overwrite").json(path)


def track_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` unplayed tracks per listener from implicit play counts."""
    return models.track_recommendations(_events(spark, root), _catalog(spark, root), k)


def listener_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Listeners clustered by the artists they play."""
    return models.listener_taste_clusters(_events(spark, root))


# Relational steps on their own ----------------------------------------------------

def song_columns(spark: SparkSession, root: str) -> DataFrame:
    """The songs columns of every catalog record."""
    return primitives.song_columns(_catalog(spark, root))


def renamed_play_columns(spark: SparkSession, root: str) -> DataFrame:
    """Play columns under the fact table's names."""
    return primitives.renamed_play_columns(_events(spark, root))


def play_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """start_time and UTC calendar parts of every play."""
    return primitives.play_calendar_parts(_events(spark, root))


def records_with_song_id(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records with a song id."""
    return primitives.records_with_song_id(_catalog(spark, root))


def songplays_in_year(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Stored songplays of one play year, read through partition pruning."""
    out = work_dir(spark, "songplays_year")
    write_star_table(_songplays(spark, root), out, "songplays")
    return primitives.plays_in_year(read_star_table(spark, out, "songplays"), year)


def songplays_partition_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored songplays read back through the path pattern of the 2018 partitions."""
    out = work_dir(spark, "songplays_scan")
    write_star_table(_songplays(spark, root), out, "songplays")
    return read_star_table(spark, out, "songplays", "year=2018/month=*")


def songs_by_sql(spark: SparkSession, root: str) -> DataFrame:
    """The songs rows selected by SQL over a temporary view of the catalog."""
    _catalog(spark, root).createOrReplaceTempView("playmart_song_records")
    return spark.sql("SELECT song_id, duration, artist_id, year, title "
                     "FROM playmart_song_records WHERE song_id IS NOT NULL")


def match_plays_to_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every play left-joined to the catalog records of its exact key (not written)."""
    return _songplays(spark, root)


def songplays_with_songs(spark: SparkSession, root: str) -> DataFrame:
    """songplays left-joined to the songs rows of the same song id."""
    catalog = _catalog(spark, root)
    return primitives.plays_with_songs(_songplays(spark, root), star.songs_table(catalog),
                                       reports.hot_ids(_events(spark, root), catalog, "song_id"))


def songplays_with_artist(spark: SparkSession, root: str) -> DataFrame:
    """songplays left-joined to one row of the play's artist."""
    catalog = _catalog(spark, root)
    return primitives.plays_with_artist(_songplays(spark, root), star.one_row_per_artist(catalog),
                                        reports.hot_ids(_events(spark, root), catalog, "artist_id"))


def user_counts_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Per-user wide-table counts joined to the users rows."""
    return primitives.user_counts_with_names(_plays_per_user(spark, root), star.users_table(_events(spark, root)))


def distinct_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user profiles of plays (the users table, not written)."""
    return star.users_table(_events(spark, root))


def distinct_play_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct play timestamps with their start time."""
    return primitives.distinct_play_times(_events(spark, root))


def play_count_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Plays per user id."""
    return primitives.play_count_by_user(_events(spark, root))


def play_count_by_user_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Plays per user id, most first."""
    return primitives.play_count_by_user_sorted(_events(spark, root))


def play_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Play time in epoch seconds, fraction kept."""
    return primitives.play_time_function(_events(spark, root), "seconds")


def play_start_time(spark: SparkSession, root: str) -> DataFrame:
    """Play time as a timestamp, exact to the millisecond."""
    return primitives.play_time_function(_events(spark, root), "start_time")


def play_date(spark: SparkSession, root: str) -> DataFrame:
    """UTC date of each play."""
    return primitives.play_time_function(_events(spark, root), "date")


def play_hour(spark: SparkSession, root: str) -> DataFrame:
    """UTC hour of each play."""
    return primitives.play_time_function(_events(spark, root), "hour")


def play_day(spark: SparkSession, root: str) -> DataFrame:
    """UTC day of month of each play."""
    return primitives.play_time_function(_events(spark, root), "day")


def play_week(spark: SparkSession, root: str) -> DataFrame:
    """ISO week of each play."""
    return primitives.play_time_function(_events(spark, root), "week")


def play_month(spark: SparkSession, root: str) -> DataFrame:
    """UTC month of each play."""
    return primitives.play_time_function(_events(spark, root), "month")


def play_year(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar year of each play."""
    return primitives.play_time_function(_events(spark, root), "year")


def play_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Weekday of each play, Sunday=1 to Saturday=7."""
    return primitives.play_time_function(_events(spark, root), "weekday")


def active_listeners_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated active listeners per day, week and month, from stored daily sketches."""
    out = work_dir(spark, "listener_sketches")
    sketches.daily_listener_sketches(_events(spark, root)).write.mode("overwrite").parquet(out)
    return sketches.active_listeners_by_period(spark.read.parquet(out))


# Listening together ---------------------------------------------------------

def co_listen_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tracks played in at least three common sessions, for lists of what listeners also played."""
    return co_listening.co_listen_pairs(_events(spark, root))


def co_listen_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of tracks that are linked by common sessions, directly or through others."""
    return co_listening.co_listen_components(_events(spark, root))


def track_rank(spark: SparkSession, root: str) -> DataFrame:
    """How central each track is among the tracks played together."""
    return co_listening.track_rank(_events(spark, root))


def artist_listener_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of artists, the estimated share of one's listeners who also play the other."""
    return overlap.artist_listener_overlap(star.songplays_table(_events(spark, root), _catalog(spark, root)))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each day's largest number of songs playing at the same moment, for planning capacity."""
    return concurrency.peak_concurrent_plays(_events(spark, root))


def inferred_json_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types found in all lines of both JSON deliveries, beside the declared types."""
    return schema_comparison(read_input(spark, root, "song_json"), CATALOG_JSON_KINDS, "catalog").unionByName(
        schema_comparison(read_input(spark, root, "log_json"), LOG_JSON_KINDS, "log"))


# Songs and listeners --------------------------------------------------------

def canonical_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every song id with one id for all records of the same song, so that their plays count together."""
    return canonical.canonical_songs(_catalog(spark, root))


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners whose sessions play at the same time."""
    return concurrency.shared_accounts(_events(spark, root))


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's year in music."""
    return listeners.listener_year_review(_events(spark, root))


def listener_daily_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's recent activity as of every date, stored by date."""
    snapshots = listeners.listener_daily_snapshots(_events(spark, root))
    out = work_dir(spark, "listener_daily_snapshots")
    write_table(snapshots, out, ["date"], by_size=False)
    return read_table(spark, out, snapshots.schema)


def anonymised_songplays(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Songplays for outside analysts. Without a ``key``, a new secret one makes pseudonyms that nobody can repeat."""
    plays = star.songplays_table(_events(spark, root), _catalog(spark, root))
    return publish.publish_songplays(spark, plays, key or secrets.token_bytes(32), work_dir(spark, "published_songplays"))
