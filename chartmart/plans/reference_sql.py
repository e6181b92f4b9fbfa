"""Reference SQL of the main warehouse, for checking the Spark jobs.

The statements beside each operator are DuckDB SQL over the raw tables (or
other models) by name.  ``main_sql`` prefixes a final statement with every
model it may refer to as common table expressions, so the whole computation
runs from the raw tables in one statement.  These are independent, plainly
written restatements of the rules, used by the test-suite as an oracle.
"""

from __future__ import annotations

from chartmart.functions.sqltext import with_models
from chartmart.operators import archived, cleaning, dimensions, facts, staging

MAIN_MODELS: list[tuple[str, str]] = [
    ("staged_song_chart", staging.STAGED_SONG_CHART_SQL),
    ("staged_artist_chart", staging.STAGED_ARTIST_CHART_SQL),
    ("staged_songs", staging.STAGED_SONGS_SQL),
    ("staged_artists", staging.STAGED_ARTISTS_SQL),
    ("song_uri_map", cleaning.SONG_URI_MAP_SQL),
    ("daily_song_chart", cleaning.DAILY_SONG_CHART_SQL),
    ("artist_histories", cleaning.ARTIST_HISTORIES_SQL),
    ("artist_collisions", cleaning.ARTIST_COLLISIONS_SQL),
    ("artist_side_histories", cleaning.ARTIST_SIDE_HISTORIES_SQL),
    ("daily_artist_chart", cleaning.DAILY_ARTIST_CHART_SQL),
    ("songs_weekly_rollup", facts.SONGS_WEEKLY_ROLLUP_SQL),
    ("country_week_completeness", facts.COUNTRY_WEEK_COMPLETENESS_SQL),
    ("mart_songs_weekly", facts.MART_SONGS_WEEKLY_SQL),
    ("song_release_dates", facts.SONG_RELEASE_DATES_SQL),
    ("mart_song_chart_lifespan", facts.MART_SONG_CHART_LIFESPAN_SQL),
    ("mart_artist_country_weekly_presence", facts.MART_ARTIST_PRESENCE_SQL),
    ("dim_song", dimensions.DIM_SONG_SQL),
    ("dim_artist", dimensions.DIM_ARTIST_SQL),
    ("dim_country", dimensions.DIM_COUNTRY_SQL),
    ("dim_label", dimensions.DIM_LABEL_SQL),
]


def main_sql(final_sql: str) -> str:
    """``final_sql`` with every main-warehouse model defined in front of it."""
    return with_models(final_sql, MAIN_MODELS)


def model_sql(name: str) -> str:
    """The full statement that computes one main-warehouse model by name."""
    return main_sql(f"SELECT * FROM {name}")


def archived_sql(final_sql: str, window_start: str = archived.REFERENCE_WINDOW_START) -> str:
    """``final_sql`` with the main models and the archived models (for a window
    from ``window_start``) in front."""
    return with_models(final_sql, MAIN_MODELS + archived.archived_models(window_start))
