"""The main warehouse as one lazily built set of layers.

``MainWarehouse`` wires staging, cleaning, dimensions and facts together from
the raw tables.  Every layer is a DataFrame built on first use; nothing is
computed until an action runs, so a question only pays for the layers it
reads and Catalyst sees one plan from the Parquet scans to the answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chartmart.operators import cleaning, dimensions, facts, staging
from chartmart.sources.raw import RawTables


@dataclass
class MainWarehouse:
    """Silver and gold layers of the main warehouse over one set of raw tables."""

    raw: RawTables
    start_date: str = staging.DEFAULT_START_DATE
    breakout_top_n: int = facts.BREAKOUT_TOP_N

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kwargs) -> "MainWarehouse":
        return cls(RawTables.from_dir(spark, base_dir), **kwargs)

    # Silver: staging
    @cached_property
    def staged_song_chart(self) -> DataFrame:
        return staging.staged_song_chart(self.raw.charts_songs_daily, self.start_date)

    @cached_property
    def staged_artist_chart(self) -> DataFrame:
        return staging.staged_artist_chart(self.raw.charts_artists_daily, self.start_date)

    @cached_property
    def staged_songs(self) -> DataFrame:
        return staging.staged_songs(self.raw.songs)

    @cached_property
    def staged_artists(self) -> DataFrame:
        return staging.staged_artists(self.raw.artists)

    # Silver: cleaning and key resolution
    @cached_property
    def song_uri_map(self) -> DataFrame:
        return cleaning.song_uri_map(self.staged_songs)

    @cached_property
    def daily_song_chart(self) -> DataFrame:
        return cleaning.daily_song_chart(self.staged_song_chart, self.song_uri_map)

    @cached_property
    def daily_artist_chart(self) -> DataFrame:
        return cleaning.daily_artist_chart(self.staged_artist_chart)

    # Gold: dimensions
    @cached_property
    def dim_song(self) -> DataFrame:
        return dimensions.dim_song(self.staged_songs, self.daily_song_chart)

    @cached_property
    def dim_artist(self) -> DataFrame:
        return dimensions.dim_artist(self.staged_artists, self.daily_artist_chart)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dimensions.dim_country(self.raw.countries)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.daily_song_chart, self.daily_artist_chart)

    @cached_property
    def dim_label(self) -> DataFrame:
        return dimensions.dim_label(self.dim_song)

    # Gold: facts
    @cached_property
    def country_week_completeness(self) -> DataFrame:
        """Market-week completeness from the staged chart's market-days, which
        are exactly those of the daily layer, so only two columns are read."""
        return facts.country_week_completeness(self.staged_song_chart.select("country_code", "chart_date"))

    @cached_property
    def mart_songs_weekly(self) -> DataFrame:
        market_days = self.staged_song_chart.select("country_code", "chart_date")
        return facts.mart_songs_weekly(self.daily_song_chart, self.breakout_top_n, market_days)

    @cached_property
    def mart_artist_country_weekly_presence(self) -> DataFrame:
        return facts.mart_artist_country_weekly_presence(self.daily_artist_chart, self.staged_artists)

    @cached_property
    def mart_song_chart_lifespan(self) -> DataFrame:
        market_days = self.staged_song_chart.select("country_code", "chart_date")
        return facts.mart_song_chart_lifespan(self.daily_song_chart, self.start_date, market_days)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The six published gold tables by name."""
        return {
            "mart_songs_weekly": self.mart_songs_weekly,
            "mart_artist_country_weekly_presence": self.mart_artist_country_weekly_presence,
            "mart_song_chart_lifespan": self.mart_song_chart_lifespan,
            "dim_song": self.dim_song,
            "dim_artist": self.dim_artist,
            "dim_country": self.dim_country,
        }
