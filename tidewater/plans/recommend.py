"""Songs for active users, learned from who mentions what.

A factor model (alternating least squares on mentions as implicit feedback)
learns a taste vector for every user and track. Its score is added to the
track's popularity, so that users with few mentions, about whom little is
known, get well-known songs. Candidates are each user's best tracks by taste
and the most popular ones that the user hasn't mentioned.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_event_time
from tidewater.operators.grouping import rank_within
from tidewater.operators.numbering import number_rows
from tidewater.plans.mentions import parse_mentions
from tidewater.session import checkpointed, read_input

#: Different tracks that make a user active.
ACTIVE_TRACKS = 5
#: Candidates per user from popularity and from taste, each.
CANDIDATES = 50
#: Weight of the taste score (about 0 to 1) beside the logarithm of a track's users.
TASTE = 0.5


def listened(mentions: DataFrame, tracks: DataFrame) -> DataFrame:
    """(username, id, first): each user's catalogue tracks and the time of the first dated mention."""
    dated = mentions.select("username", F.col("id_song").alias("id"), parse_event_time("date").alias("at"))
    known = dated.where(F.col("at").isNotNull() & (F.col("username") != "")).join(tracks.select("id").distinct(), "id", "left_semi")
    return known.groupBy("username", "id").agg(F.min("at").alias("first"))


def split_latest(pairs: DataFrame, active: int = ACTIVE_TRACKS) -> tuple[DataFrame, DataFrame]:
    """Training pairs, and the held-out track of every active user: the one mentioned for the first time last."""
    users = pairs.groupBy("username").agg(
        F.count(F.lit(1)).alias("tracks"), F.min_by("id", F.struct(-F.unix_micros("first"), "id")).alias("id"))
    held_out = users.where(F.col("tracks") >= active).select("username", "id")
    return pairs.join(held_out, ["username", "id"], "left_anti"), held_out


def recommend(train: DataFrame, users: DataFrame, tracks: DataFrame, songs: int = 10, taste: float = TASTE, seed: int = 3) -> DataFrame:
    """The ``songs`` best tracks that each of ``users`` hasn't mentioned in ``train``: username, position, id.

    There are fewer only where the catalogue holds fewer such tracks.
    """
    train = checkpointed(train.select("username", "id"))
    fans = train.groupBy("id").agg(F.count(F.lit(1)).alias("fans"))
    songs_by_fame = tracks.select("id").distinct().join(fans, "id", "left").select("id", F.coalesce("fans", F.lit(0)).alias("fans"))
    fame = checkpointed(number_rows(songs_by_fame, [F.desc("fans"), F.asc("id")], "item"))
    people = checkpointed(number_rows(train.groupBy("username").agg(F.count(F.lit(1)).alias("known")), [F.asc("username")], "user"))
    wanted = people.join(users.select("username").distinct(), "username", "left_semi")
    if wanted.limit(1).count() == 0:
        return wanted.select("username", F.lit(1).alias("position"), F.lit("").alias("id"))

    ratings = train.join(people, "username").join(fame, "id").select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("rating"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=16, maxIter=6, regParam=0.1, alpha=10.0, seed=seed).fit(ratings)
    liked = model.recommendForUserSubset(wanted.select(F.col("user").cast("int")), CANDIDATES).select("user", F.explode("recommendations.item").alias("item"))
    # As many popular tracks as a user knows, and some more, always leave enough unknown ones.
    popular = wanted.select("user", F.explode(F.sequence(F.lit(0), F.col("known") + CANDIDATES)).alias("item"))
    candidates = liked.select(F.col("user").cast("long"), F.col("item").cast("long")).union(popular).distinct()
    unknown = candidates.join(wanted, "user").join(fame, "item").join(train, ["username", "id"], "left_anti")

    factors = [f.select(F.col("id").cast("long").alias(key), F.col("features").alias(f"{key}_taste")) for f, key in ((model.userFactors, "user"), (model.itemFactors, "item"))]
    both = F.zip_with("user_taste", "item_taste", lambda a, b: a.cast("double") * b)
    match = F.coalesce(F.aggregate(both, F.lit(0.0), lambda total, part: total + part), F.lit(0.0))
    scored = unknown.join(factors[0], "user", "left").join(factors[1], "item", "left").select(
        "username", "id", (F.log1p("fans") + taste * match).alias("score"))
    best = rank_within(scored, ["username"], [F.desc("score"), F.asc("id")], songs, "position")
    return best.select("username", "position", "id")


def track_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten songs for every active user, learned without the track that the user took up last."""
    tracks = read_input(spark, tables, "track_catalog")
    pairs = checkpointed(listened(parse_mentions(read_input(spark, tables, "mention_messages")), tracks))
    train, held_out = split_latest(pairs)
    return recommend(train, held_out, tracks)
