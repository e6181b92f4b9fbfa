"""Where hits start and what comes next: lead times between markets, stream forecasts, and the
songs that will enter a market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BACKTEST_WEEKS = 8
LEARN_FROM_WEEKS = 26
#: Changes of a song's streams from week to week that part falling, steady and rising songs.
CHANGES = (0.7, 0.9, 1.1, 1.4)

#: Days within which a song must enter a market.
ENTRY_DAYS = 28
ENTRY_BACKTESTS = 26
ENTRY_LEARN_WEEKS = 52
#: Days since a song first charted that part brand-new, new and older songs.
AGES = (2, 3, 5, 8, 15, 29)
#: Chances of a situation count as if it had been seen this often with the overall rate.
PRIOR = 20


def market_lead_lag(lifespan: DataFrame) -> DataFrame:
    """For every two markets that share songs, how often and by how many days the first
    charts them earlier (median over the shared songs, negative when it is usually later).

    Markets are only paired within a song, of which each has one row, and the pairs are
    counted by difference in days before they are shuffled, so what is exchanged depends
    on the markets and not on the number of songs.  'global' is a market of its own."""
    seen = (
        lifespan.filter(F.col("country_code").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.sort_array(F.collect_list(F.struct("country_code", F.unix_date("first_chart_date").alias("day")))).alias("markets"))
    )
    one = seen.select("markets", F.posexplode("markets").alias("place", "one"))
    later_in_list = F.slice("markets", F.col("place") + 2, F.size("markets"))
    pairs = one.select("one", F.explode(later_in_list).alias("other")).groupBy(
        F.col("one.country_code").alias("country_code"),
        F.col("other.country_code").alias("other_country_code"),
        (F.col("other.day") - F.col("one.day")).alias("lead"),
    ).agg(F.count(F.lit(1)).alias("songs"))
    both = pairs.unionByName(
        pairs.select(
            F.col("other_country_code").alias("country_code"),
            F.col("country_code").alias("other_country_code"),
            (-F.col("lead")).alias("lead"),
            "songs",
        )
    )
    return both.groupBy("country_code", "other_country_code").agg(
        F.sum("songs").alias("shared_songs"),
        F.sum(F.when(F.col("lead") > 0, F.col("songs")).otherwise(0)).alias("songs_first"),
        F.percentile("lead", 0.5, F.col("songs")).alias("median_lead_days"),
    )


def _target_weeks(weekly: DataFrame) -> DataFrame:
    """Market-weeks that can be forecast: those that are complete, as is the week before, and
    the one after the market's latest complete week (``is_backtest`` false).  ``recent``
    marks the latest of the former."""
    weeks = weekly.select("country_code", "week_start", "is_complete_week", "is_prev_week_complete").distinct()
    past = weeks.filter("is_complete_week and is_prev_week_complete").withColumn(
        "_age", F.row_number().over(Window.partitionBy("country_code").orderBy(F.desc("week_start")))
    )
    past = past.select("country_code", "week_start", F.lit(True).alias("is_backtest"), (F.col("_age") <= BACKTEST_WEEKS).alias("recent"))
    coming = weeks.filter("is_complete_week").groupBy("country_code").agg(F.date_add(F.max("week_start"), 7).alias("week_start"))
    return past.unionByName(coming.select("*", F.lit(False).alias("is_backtest"), F.lit(True).alias("recent")))


def _situation() -> Column:
    """What a song's last week says about its next: on how many days it charted, and whether it
    fell or rose (0 to 4; -1 without a week before)."""
    change = F.try_divide(F.col("last_week_streams").cast("double"), F.col("prev_week_streams"))
    steps = [(change >= edge).cast("int") for edge in CHANGES]
    return F.struct(F.col("days_on_chart").alias("days"), F.coalesce(sum(steps, F.lit(0)), F.lit(-1)).alias("change"))


def forecast_weekly_streams(weekly: DataFrame) -> DataFrame:
    """Streams of every charting song in its market's coming week, and forecasts of the
    latest complete weeks beside what happened.

    A forecast is the song's last week times a factor: the median, weighted by streams, of
    what became of songs in the same situation in the weeks before.  That median is the
    factor with the smallest summed error over those weeks.  Only weeks before the
    target week are looked at.  Songs that leave the chart count as having no streams.

    What is learned are counts by situation and rounded factor, whose number doesn't grow
    with the charts."""
    weekly = weekly.filter(F.col("country_code").isNotNull() & F.col("song_id").isNotNull())
    song = Window.partitionBy("country_code", "song_id").orderBy("week_start")
    next_week = F.date_add("week_start", 7)
    charts_on = F.lead("week_start").over(song).eqNullSafe(next_week)
    songs = weekly.select(
        "country_code",
        "song_id",
        next_week.alias("week_start"),
        F.col("weekly_streams").alias("last_week_streams"),
        F.when(charts_on, F.lead("weekly_streams").over(song)).otherwise(0).alias("actual_streams"),
        "days_on_chart",
        "prev_week_streams",
    ).filter(F.col("last_week_streams").isNotNull())
    # One row per market and week, so small beside the songs.
    rows = songs.join(F.broadcast(_target_weeks(weekly)), ["country_code", "week_start"]).withColumn("situation", _situation())

    became = F.round(F.col("actual_streams") / F.col("last_week_streams"), 2)
    seen = (
        rows.filter("is_backtest and actual_streams is not null and last_week_streams > 0")
        .groupBy("week_start", "situation", became.alias("factor"))
        .agg(F.sum("last_week_streams").alias("weight"))
    )
    following = F.expr(f"sequence(date_add(week_start, 7), date_add(week_start, {7 * LEARN_FROM_WEEKS}), interval 7 days)")
    factors = (
        seen.withColumn("week_start", F.explode(following))
        .groupBy("week_start", "situation")
        .agg(F.percentile("factor", 0.5, F.col("weight")).alias("factor"))
    )
    return rows.filter("recent").join(factors, ["week_start", "situation"], "left").select(
        "week_start",
        "country_code",
        "song_id",
        "is_backtest",
        "last_week_streams",
        F.when(F.col("is_backtest"), F.col("actual_streams")).alias("actual_streams"),
        (F.col("last_week_streams") * F.coalesce("factor", F.lit(1.0))).alias("forecast_streams"),
    )


def _entry_situation() -> Column:
    """What tells how likely a song enters one more market: how new it is, and in how many
    markets it has charted (by powers of two)."""
    return F.struct(
        sum([(F.col("age") >= edge).cast("int") for edge in AGES], F.lit(0)).alias("age"),
        F.floor(F.log2(F.size("known"))).alias("markets"),
    )


def next_market_entries(daily: DataFrame, top: int = 10) -> DataFrame:
    """For every market, the songs charting elsewhere that are likeliest to enter its chart within
    28 days: as of the day after the latest chart day, and of 26 earlier dates beside what happened.

    A candidate has charted in another market in the seven days before, and never in this one.
    Its chance is how often songs in the same situation entered a market, as seen by then: only
    dates whose 28 days had passed are learned from.  Of equal chances the newest song comes
    first, then the one with more streams.

    Chances are learned from one row per song and week, as a song's candidates all share
    its situation.  Songs are paired with markets only for the dates asked for, and a market is a word
    in an array until then (there are a few hundred)."""
    rows = daily.filter(F.col("country_code").isNotNull() & F.col("song_id").isNotNull())
    latest = rows.agg(F.date_add(F.max("chart_date"), 1).alias("latest"))
    weeks_ago = F.floor((F.datediff("latest", "chart_date") - 1) / 7).cast("int")
    weeks = (
        rows.crossJoin(F.broadcast(latest))
        .groupBy("song_id", "country_code", "latest", F.date_sub("latest", 7 * weeks_ago).alias("as_of"))
        .agg(F.min("chart_date").alias("first"), F.sum("streams").alias("streams"))
    )
    debuts = weeks.groupBy("song_id", "country_code").agg(F.min("first").alias("first"))
    by_song = debuts.groupBy("song_id").agg(F.collect_list(F.struct("country_code", "first")).alias("debuts"))
    opened = debuts.groupBy("country_code").agg(F.min("first").alias("first"))
    markets = opened.agg(F.collect_list(F.struct("country_code", "first")).alias("markets"))

    def names(entries: str, chosen) -> Column:
        return F.transform(F.filter(entries, lambda e: chosen(e["first"])), lambda e: e["country_code"])

    before = lambda day: day < F.col("as_of")
    soon = lambda day: (day >= F.col("as_of")) & (day < F.date_add("as_of", ENTRY_DAYS))
    songs = (
        weeks.groupBy("song_id", "latest", "as_of").agg(F.sum("streams").alias("streams"))
        .join(by_song, "song_id").crossJoin(F.broadcast(markets))
        .select(
            "song_id", "latest", "as_of", "streams",
            F.datediff("as_of", F.array_min(F.transform("debuts", lambda e: e["first"]))).alias("age"),
            names("debuts", before).alias("known"),
            names("debuts", soon).alias("entries"),
            names("markets", before).alias("open"),
        )
        .withColumn("situation", _entry_situation())
    )
    seen = songs.groupBy("latest", "as_of", "situation").agg(
        F.sum(F.size("open") - F.size("known")).alias("places"), F.sum(F.size(F.array_intersect("entries", "open"))).alias("entered")
    )
    following = F.expr(
        f"filter(transform(sequence({ENTRY_DAYS // 7}, {ENTRY_LEARN_WEEKS}), w -> date_add(as_of, 7 * w)), d -> d <= latest)"
    )
    # A row for each situation and date: few, however large the charts.
    learned = seen.withColumn("as_of", F.explode(following)).groupBy("as_of", "situation").agg(
        F.sum("places").alias("places"), F.sum("entered").alias("entered")
    )
    date = Window.partitionBy("as_of")
    overall = F.coalesce(F.try_divide(F.sum("entered").over(date), F.sum("places").over(date)), F.lit(0.0))
    chances = learned.select(
        "as_of", "situation", ((F.col("entered") + PRIOR * overall) / (F.col("places") + PRIOR)).alias("chance")
    )
    age_in_days = F.datediff("latest", "as_of")
    asked = songs.filter((age_in_days == 0) | age_in_days.between(ENTRY_DAYS, ENTRY_DAYS + 7 * (ENTRY_BACKTESTS - 1)))
    candidates = asked.join(F.broadcast(chances), ["as_of", "situation"], "left").select(
        "as_of", "latest", "song_id", "chance", "age", "streams", "entries", F.explode(F.array_except("open", "known")).alias("country_code")
    )
    likeliest = Window.partitionBy("as_of", "country_code").orderBy(
        F.desc_nulls_last("chance"), "age", F.desc_nulls_last("streams"), "song_id"
    )
    is_backtest = F.col("as_of") < F.col("latest")
    return candidates.withColumn("likelihood_rank", F.row_number().over(likeliest)).filter(F.col("likelihood_rank") <= top).select(
        "as_of",
        "country_code",
        F.col("likelihood_rank").cast("long").alias("likelihood_rank"),
        "song_id",
        is_backtest.alias("is_backtest"),
        F.when(is_backtest, F.array_contains("entries", F.col("country_code"))).alias("entered"),
    )
