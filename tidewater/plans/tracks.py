"""Song catalogue: cleaning, mention ranking, artist reports and a popularity model.

The catalogue is small next to the message stream, but every job here is
written as a distributed plan: mentions are aggregated per track before
they meet the catalogue, so a hot track never skews a join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import flatten_list_literal, list_literal_items, strip_symbols
from tidewater.operators.graph import connected_components, pagerank
from tidewater.operators.grouping import count_matches, explode_pairs
from tidewater.plans import mentions as mention_plans
from tidewater.session import read_input
from tidewater.sources import catalog

# Tables the catalogue jobs publish: the cleaned catalogue and the mention ranking.
CATALOG_TABLE = "dataspotify"
RANKING_TABLE = "popularsong"
MODEL_FEATURES = ["year", "explicit", "duration_ms", "danceability", "energy", "acousticness", "valence", "tempo"]


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Symbols, marks and controls deleted from titles; list marks deleted from artists."""
    return tracks.withColumns({
        "name": strip_symbols("name"),
        "artists": flatten_list_literal("artists"),
    })


def track_totals(tracks: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every catalogue track with its number of mentions (0 when none), in no order."""
    return count_matches(tracks.select("id", "artists", "name"), mentions, "id", "id_song", "total")


def most_mentioned_first(totals: DataFrame) -> DataFrame:
    """Track totals in ranking order. The id splits the many tracks with equal totals over the sort's tasks."""
    return totals.orderBy(F.col("total").desc(), "id")


def popular_tracks(tracks: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every catalogue track with its number of mentions, most mentioned first."""
    return most_mentioned_first(track_totals(tracks, mentions))


def popular_songs_job(spark: SparkSession, tracks: DataFrame, landed: DataFrame, database: str) -> DataFrame:
    """Deduplicate landed mentions into their own table, rank the catalogue, publish and show it.

    The landing files are only read. The totals are stored as Parquet
    (replacing earlier output) and sorted when read; the first 20 rows are printed.
    """
    catalog.ensure_database(spark, database)
    catalog.write_table(clean_tracks(tracks), f"{database}.{CATALOG_TABLE}")
    unique = mention_plans.dedupe_job(spark, landed, database)
    catalog.write_table(track_totals(spark.table(f"{database}.{CATALOG_TABLE}"), unique), f"{database}.{RANKING_TABLE}")
    result = most_mentioned_first(spark.table(f"{database}.{RANKING_TABLE}"))
    catalog.preview(result, 20)
    return result


def duplicate_titles(tracks: DataFrame) -> DataFrame:
    """Songs listed under several ids with the same exact title and artists."""
    named = tracks.where(F.col("name").isNotNull())
    groups = named.groupBy("name", "artists").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.where(F.col("copies") >= 2)


def popularity_by_year(tracks: DataFrame) -> DataFrame:
    """Catalogue size, mean popularity and audio profile per release year."""
    return tracks.groupBy("year").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.avg("tempo").alias("avg_tempo"),
        F.avg("explicit").alias("explicit_share"),
    )


def credited_artists(tracks: DataFrame) -> DataFrame:
    """One row per (track, distinct credited artist), with whether it is the lead artist."""
    items = list_literal_items("artists")
    per_row = tracks.select("id", "popularity", items.alias("_items"))
    return per_row.select(
        "id", "popularity",
        F.explode(F.array_distinct("_items")).alias("artist"),
        F.element_at("_items", 1).alias("_lead"),
    ).withColumn("is_lead", F.col("artist") == F.col("_lead")).drop("_lead")


def artist_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks, lead credits and mean popularity per credited artist."""
    return credited_artists(tracks).groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count(F.when(F.col("is_lead"), F.lit(1))).alias("lead_tracks"),
        F.avg("popularity").alias("avg_popularity"),
    )


def artist_mentions(tracks: DataFrame, mentions: DataFrame) -> DataFrame:
    """Deduplicated mentions and distinct mentioned tracks per credited artist.

    Mentions are counted per track first; only those per-track totals are
    joined to the catalogue and spread over the credited artists.
    """
    per_track = (mentions.where(F.col("id_song").isNotNull())
                 .groupBy(F.col("id_song").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    credited = credited_artists(tracks).join(per_track, "id")
    return credited.groupBy("artist").agg(F.sum("_n").alias("mentions"), F.count(F.lit(1)).alias("tracks"))


def collaboration_edges(tracks: DataFrame, all_pairs: bool) -> tuple[DataFrame, DataFrame]:
    """Artists (vertices) and collaboration links (edges) from the catalogue's credit lists.

    With ``all_pairs`` every two artists credited on one row are linked;
    otherwise each artist is linked to the row's first artist, which keeps
    the same connected groups with fewer edges.
    """
    items = tracks.select(F.array_distinct(list_literal_items("artists")).alias("a"))
    vertices = items.select(F.explode("a").alias("id")).distinct()
    if all_pairs:
        edges = explode_pairs(items, "a", a="src", b="dst")
    else:
        edges = items.select(F.element_at("a", 1).alias("src"), F.explode("a").alias("dst"))
    return vertices, edges.where(F.col("src") != F.col("dst")).distinct()


def collaboration_components(tracks: DataFrame) -> DataFrame:
    """Each artist's collaboration circle: its smallest member and its size."""
    vertices, edges = collaboration_edges(tracks, all_pairs=False)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("artist"), "component", "size")


def artist_centrality(tracks: DataFrame, iterations: int = 20) -> DataFrame:
    """PageRank of each artist in the collaboration graph."""
    vertices, edges = collaboration_edges(tracks, all_pairs=True)
    return pagerank(vertices, edges, iterations).select(F.col("id").alias("artist"), "rank")


def popularity_model(tracks: DataFrame) -> DataFrame:
    """Predict popularity from release year and audio features; score the held-out rows.

    Held-out rows are those whose id ends in a digit; a least-squares linear
    model (features standardised) trains only on the others. It beat
    tree ensembles on held-out error for this catalogue, whose popularity
    moves mostly with release year. Predictions are clipped to 0..100.
    """
    held_out = F.col("id").rlike("[0-9]$")
    rows = tracks.select("id", "popularity", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])
    train, test = rows.where(~held_out), rows.where(held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="popularity", standardization=True),
    ])
    model = pipeline.fit(train.withColumn("popularity", F.col("popularity").cast("double")))
    scored = model.transform(test)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0))
    return scored.select("id", F.col("popularity").cast("int"), clipped.alias("predicted"))


def approx_mentioners(tracks: DataFrame, mentions: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct users mentioning each catalogue track (HyperLogLog per track).

    Sketches are built per track first (merging map-side, so a hot track is
    one small sketch per task) and only then matched to catalogue ids.
    """
    per_track = (mentions.where(F.col("id_song").isNotNull())
                 .groupBy(F.col("id_song").alias("id"))
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", F.lit(log2_buckets))).alias("users")))
    return per_track.join(tracks.select("id"), "id", "left_semi")


# ---------------------------------------------------------------- entry points taking (spark, tables)

def _tracks(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "track_catalog")


def track_catalog_load(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the cleaned catalogue as Parquet in a fresh database and return it."""
    database = catalog.run_database(spark, "tracks")
    catalog.write_table(clean_tracks(_tracks(spark, tables)), f"{database}.{CATALOG_TABLE}")
    return spark.table(f"{database}.{CATALOG_TABLE}")


def popular_songs(spark: SparkSession, tables: str) -> DataFrame:
    """Rank every catalogue track by its deduplicated mentions (publishes the ranking)."""
    database = catalog.run_database(spark, "tracks")
    landed = mention_plans.parse_mentions(read_input(spark, tables, "mention_messages"), keep_position=False)
    return popular_songs_job(spark, _tracks(spark, tables), landed, database)


def track_duplicate_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Songs listed under several ids with the same title and artists."""
    return duplicate_titles(_tracks(spark, tables))


def track_popularity_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue size, popularity and audio profile per release year."""
    return popularity_by_year(_tracks(spark, tables))


def catalog_artist_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks, lead credits and mean popularity per credited artist."""
    return artist_tracks(_tracks(spark, tables))


def artist_mention_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated mentions and mentioned tracks per credited artist."""
    return artist_mentions(_tracks(spark, tables), mention_plans._mentions(spark, tables))


def artist_collaboration_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each artist's collaboration circle and its size."""
    return collaboration_components(_tracks(spark, tables))


def artist_rank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of each artist in the collaboration graph."""
    return artist_centrality(_tracks(spark, tables))


def track_popularity_model(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out popularity predictions from year and audio features."""
    return popularity_model(_tracks(spark, tables))


def approx_distinct_mentioners_per_track(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users mentioning each catalogue track."""
    return approx_mentioners(_tracks(spark, tables), mention_plans._mentions(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRACK_CATALOG_LOAD_SQL = r"""
SELECT id, regexp_replace(name, '[^\p{L}\p{N}\p{P}\p{Z}]', '', 'g') AS name,
       regexp_replace(artists, '[\[\]'']', '', 'g') AS artists,
       year, release_date, popularity, duration_ms, explicit, danceability, energy, acousticness, valence, tempo
FROM track_catalog
"""

POPULAR_SONGS_SQL = f"""
WITH c AS (SELECT id_song, count(*) AS n FROM ({mention_plans.MENTIONS_DEDUPE_SQL}) GROUP BY id_song),
t AS ({TRACK_CATALOG_LOAD_SQL})
SELECT t.id, t.artists, t.name, coalesce(c.n, 0) AS total FROM t LEFT JOIN c ON c.id_song = t.id
"""

TRACK_DUPLICATE_TITLES_SQL = """
SELECT name, artists, count(*) AS copies, list_sort(list(id)) AS ids FROM track_catalog
WHERE name IS NOT NULL GROUP BY name, artists HAVING count(*) >= 2
"""

TRACK_POPULARITY_BY_YEAR_SQL = """
SELECT year, count(*) AS tracks, avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(tempo) AS avg_tempo, avg(explicit) AS explicit_share
FROM track_catalog GROUP BY year
"""

_CREDITS_SQL = """
WITH items AS (
  SELECT id, popularity,
         list_transform(regexp_extract_all(artists, '''[^'']*''|"[^"]*"'), lambda x: substr(x, 2, length(x) - 2))
           AS a
  FROM track_catalog),
credits AS (SELECT DISTINCT id, popularity, unnest(a) AS artist, a[1] AS lead FROM items)
"""

CATALOG_ARTIST_TRACKS_SQL = _CREDITS_SQL + """
SELECT artist, count(*) AS tracks, count(*) FILTER (WHERE artist = lead) AS lead_tracks,
       avg(popularity) AS avg_popularity
FROM credits GROUP BY artist
"""

ARTIST_MENTION_COUNTS_SQL = _CREDITS_SQL + f""",
per_track AS (SELECT id_song, count(*) AS n FROM ({mention_plans.MENTIONS_DEDUPE_SQL}) GROUP BY id_song)
SELECT artist, CAST(sum(n) AS BIGINT) AS mentions, count(*) AS tracks
FROM credits JOIN per_track ON per_track.id_song = credits.id GROUP BY artist
"""
