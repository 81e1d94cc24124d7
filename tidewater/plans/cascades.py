"""How far tweets spread through retweets and retweets of retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.tweets import unique_tweets
from tidewater.session import checkpointed, read_input


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parents`` (id, parent) to the end: id, at (where it ends), steps and endless (it ends in a circle).

    Every round doubles the steps taken. As long as some chain hasn't ended,
    a round ends at least one, so once a round ends none, only circles are left.
    """
    chains, left = checkpointed(parents.select("id", F.col("parent").alias("at"), F.lit(1).cast("long").alias("steps"))), None
    while True:
        ahead = chains.select(F.col("id").alias("via"), F.col("at").alias("next"), F.col("steps").alias("more"))
        chains = checkpointed(chains.join(ahead, chains["at"] == ahead["via"], "left").select(
            "id", F.coalesce("next", "at").alias("at"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("via").isNotNull().alias("endless")))
        going = chains.where("endless").count()
        if going in (0, left):
            return chains
        left = going


def retweet_cascades(objects: DataFrame) -> DataFrame:
    """Per tweet that others lead back to: how many, over how many steps, by how many users, and the latest time.

    Only tweets that were themselves retweeted are followed from step to step.
    The others, nearly all of them, take their parent's result. Tweets that
    lead into a circle have no root and are left out.
    """
    tweets = unique_tweets(objects.select("id", F.col("retweeted_status.id").alias("parent"), F.col("user.screen_name").alias("username"), "created_at"))
    retweets = checkpointed(tweets.where(F.col("parent").isNotNull()))
    retweeted = retweets.select(F.col("parent").alias("id")).distinct()
    above = _roots(retweets.select("id", "parent").join(retweeted, "id", "left_semi")).withColumnRenamed("id", "parent")
    traced = retweets.join(above, "parent", "left").where(~F.coalesce("endless", F.lit(False)))
    return traced.groupBy(F.coalesce("at", "parent").alias("root_id")).agg(
        F.count(F.lit(1)).alias("retweets"),
        (F.max(F.coalesce("steps", F.lit(0))) + 1).alias("depth"),
        F.count_distinct("username").alias("users"),
        F.max("created_at").alias("last_at"))


def tweet_retweet_cascades(spark: SparkSession, tables: str) -> DataFrame:
    """How far each tweet spread through direct and indirect retweets."""
    return retweet_cascades(read_input(spark, tables, "tweet_objects"))


# ---------------------------------------------------------------- reference SQL (DuckDB, over tweet_objects)

TWEET_RETWEET_CASCADES_SQL = """
WITH RECURSIVE tweets AS (
  SELECT id, retweeted_status.id AS parent, "user".screen_name AS username, created_at
  FROM tweet_objects QUALIFY row_number() OVER (PARTITION BY id) = 1),
walks AS (
  SELECT id, parent AS at, [id] AS seen FROM tweets WHERE parent IS NOT NULL
  UNION ALL
  SELECT w.id, t.parent, list_append(w.seen, t.id) FROM walks w JOIN tweets t ON t.id = w.at
  WHERE t.parent IS NOT NULL AND NOT list_contains(w.seen, t.id))
SELECT w.at AS root_id, count(*) AS retweets, max(len(w.seen)) AS depth, count(DISTINCT t.username) AS users, max(t.created_at) AS last_at
FROM walks w JOIN tweets t USING (id)
WHERE w.at NOT IN (SELECT id FROM tweets WHERE parent IS NOT NULL)
GROUP BY w.at
"""
