"""The network of artists who have songs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of an artist's centrality that comes through their links; the rest is equal for all.
DAMPING = 0.85
#: Greatest relative error of a centrality.
TOLERANCE = 0.002


def _links(together: DataFrame) -> DataFrame:
    """``(a, b, weight)`` in both directions: how many songs credit two different artists."""
    one = together.select("artists", F.explode("artists").alias("a"))
    return one.select("a", F.explode("artists").alias("b")).filter("a != b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def _standing(links: DataFrame, artists: DataFrame) -> DataFrame:
    """``artists`` with ``centrality``: PageRank over weighted links in both directions.

    Solved for each artist's centrality relative to their share of all links, which is how a
    walk without restarts would end.  Relative values are an average over neighbours plus a
    constant, so an error is at most what a step changes, divided by (1 - DAMPING); this tells
    when to stop.  Steps overshoot by Chebyshev's factors, which takes about a third of the
    steps of plain iteration.  Each cuts its lineage through the checkpoint folder."""
    count, strength = artists.agg(F.count(F.lit(1)), F.sum("strength")).first()
    if not count:
        return artists.withColumn("centrality", F.lit(0.0))
    constant = (1 - DAMPING) * strength / count / F.col("strength")
    state = artists.select("artist_uri", "strength", F.lit(1.0).alias("now"), F.lit(1.0).alias("before"))
    factor, steps = 1.0, 0
    while True:
        around = links.join(state.select(F.col("artist_uri").alias("b"), "now"), "b").groupBy(F.col("a").alias("artist_uri")).agg(
            F.sum(F.col("weight") * F.col("now")).alias("around")
        )
        after = constant + DAMPING * F.col("around") / F.col("strength")
        state = state.join(around, "artist_uri").select(
            "artist_uri",
            "strength",
            (F.col("before") + factor * (after - F.col("before"))).alias("now"),
            F.col("now").alias("before"),
            F.abs(after - F.col("now")).alias("change"),
        ).checkpoint()
        change, least = state.agg(F.max("change"), F.min("before")).first()
        if change / (1 - DAMPING) <= TOLERANCE * least:
            break
        steps += 1
        factor = 1 / (1 - DAMPING**2 / (2 if steps == 1 else 4) * factor)
    # Relative values of the last step whose error is known, made to add up to 1.
    weighted = F.col("before") * F.col("strength")
    total = state.agg(F.sum(weighted)).first()[0]
    return artists.join(state.select("artist_uri", (weighted / total).alias("centrality")), "artist_uri")


def collaboration_network(credits: DataFrame, charted_songs: DataFrame, artists_dim: DataFrame) -> DataFrame:
    """How central each artist is among those who have charted songs together.

    Two artists are linked by every song of ``charted_songs`` (``song_id``) that credits
    both in ``credits`` (distinct ``song_id``, ``artist_uri``).  Returns for every artist with a link the
    number of artists and songs that link them, and a ``centrality`` that flows along links
    by their number of songs; all centralities add up to 1.

    Artists are only paired within a song, whose credits are few; what a step exchanges
    grows with the links, not with the chart."""
    together = (
        credits.join(charted_songs.filter(F.col("song_id").isNotNull()).distinct(), "song_id", "left_semi")
        .groupBy("song_id").agg(F.collect_set("artist_uri").alias("artists")).filter(F.size("artists") > 1)
    ).checkpoint()
    links = _links(together).checkpoint()
    artists = links.groupBy(F.col("a").alias("artist_uri")).agg(
        F.count(F.lit(1)).alias("collaborators"), F.sum("weight").alias("strength")
    ).checkpoint()
    songs = together.select(F.explode("artists").alias("artist_uri")).groupBy("artist_uri").agg(F.count(F.lit(1)).alias("joint_songs"))
    return (
        _standing(links, artists).join(songs, "artist_uri")
        .join(artists_dim.select("artist_uri", "artist_name"), "artist_uri", "left")
        .select("artist_uri", "artist_name", "collaborators", "joint_songs", "centrality")
    )
