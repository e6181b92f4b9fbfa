"""Song alias components: which track URIs belong together.

Catalogue rows list every URI of a song, but a URI can be listed under two
songs and a song's list can miss an alias.  Following the lists transitively
groups URIs into connected components; a component with more than one main
URI exposes URIs listed under several songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmart.operators.components import connected_components


def alias_graph(songs: DataFrame, chart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges of the alias graph.

    Nodes are catalogue main URIs, the items of their URI lists (empty items
    ignored) and every charted URI; each list item is joined to its row's
    main URI.
    """
    items = songs.select(
        "track_uri", F.explode(F.split(F.col("all_uris"), "[|]", -1)).alias("item")
    ).filter(F.col("item") != "")
    edges = items.select(F.col("track_uri").alias("src"), F.col("item").alias("dst")).filter(
        F.col("src") != F.col("dst")
    )
    both_ways = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes = (
        songs.select(F.col("track_uri").alias("uri"))
        .unionByName(items.select(F.col("item").alias("uri")))
        .unionByName(chart.select(F.col("uri").alias("uri")))
        .filter(F.col("uri").isNotNull())
        .distinct()
    )
    return nodes, both_ways


def song_alias_components(songs: DataFrame, chart: DataFrame) -> DataFrame:
    """One row per URI: its component, the component's size and how many
    catalogue main URIs it holds."""
    nodes, edges = alias_graph(songs, chart)
    linked = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = nodes.join(linked.withColumnRenamed("node", "uri"), "uri", "left").select(
        "uri", F.coalesce("component", "uri").alias("component")
    )
    mains = songs.select(F.col("track_uri").alias("uri")).distinct().withColumn("_main", F.lit(1))
    sized = labels.join(mains, "uri", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size"),
        F.count("_main").alias("main_uris"),
    )
    return labels.join(sized, "component", "inner").select(
        "uri",
        "component",
        F.col("component_size").cast("long"),
        F.col("main_uris").cast("long"),
    )


# Reference SQL (DuckDB): components by recursive reachability over the edges.
SONG_ALIAS_COMPONENTS_SQL = """
WITH RECURSIVE items AS (
  SELECT track_uri, unnest(string_split(all_uris, '|')) AS item FROM songs
), edges AS (
  SELECT track_uri AS a, item AS b FROM items WHERE item <> '' AND item <> track_uri
  UNION
  SELECT item, track_uri FROM items WHERE item <> '' AND item <> track_uri
), nodes AS (
  SELECT track_uri AS uri FROM songs
  UNION SELECT item FROM items WHERE item <> ''
  UNION SELECT uri FROM charts_songs_daily WHERE uri IS NOT NULL
), reach(uri, other) AS (
  SELECT uri, uri FROM nodes
  UNION
  SELECT r.uri, e.b FROM reach r JOIN edges e ON e.a = r.other
), comp AS (
  SELECT uri, min(other) AS component FROM reach GROUP BY uri
)
SELECT c.uri, c.component,
       count(*) OVER (PARTITION BY c.component) AS component_size,
       count(s.track_uri) OVER (PARTITION BY c.component) AS main_uris
FROM comp c LEFT JOIN (SELECT DISTINCT track_uri FROM songs) s ON s.track_uri = c.uri
"""
