"""What the tweets are about, and whether they lead or follow the reported COVID cases."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.covid import COVID_CONTINENT_DAILY_CASES_SQL, continent_daily_cases, type_covid_lines
from tidewater.plans.tweets import TWEET_SNAPSHOT_SQL, clean_tweets, tweet_day, tweet_snapshot
from tidewater.session import checkpointed, read_input

LONGEST_LAG_DAYS = 28


def lag_correlations(cases: DataFrame, tweets: DataFrame, longest: int = LONGEST_LAG_DAYS) -> DataFrame:
    """Pearson correlation of two daily series at every lag from -longest to longest days.

    ``cases`` has day and cases, ``tweets`` day and tweets, one row per day.
    Days without tweets between the first and the last count 0. A positive lag
    pairs cases with later tweets. Both series are as short as the calendar.
    """
    span = tweets.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    filled = (span.select(F.explode(F.sequence("first", "last")).alias("day")).join(tweets, "day", "left")
              .select("day", F.coalesce("tweets", F.lit(0)).cast("double").alias("tweets")))
    lags = F.explode(F.sequence(F.lit(-longest), F.lit(longest))).alias("lag_days")
    shifted = cases.select(F.col("day").alias("case_day"), F.col("cases").cast("double").alias("cases"), lags)
    pairs = shifted.join(filled, F.date_add("case_day", F.col("lag_days")) == filled["day"])
    varied = (F.min("cases") < F.max("cases")) & (F.min("tweets") < F.max("tweets"))
    return pairs.groupBy("lag_days").agg(F.count(F.lit(1)).alias("days"), F.when(varied, F.corr("cases", "tweets")).alias("correlation"))


def topics_over_time(snapshot: DataFrame, topics: int = 8, words: int = 10, passes: int = 20, seed: int = 5) -> DataFrame:
    """Topics of the tweets, with their typical words and their share of each month's tweets.

    A topic model (latent Dirichlet allocation, trained online) reads the
    words of every text: letters only, three or more, lower case, links and
    user names left out. Words in over a quarter of the tweets say nothing
    about a topic and are ignored; so are words in fewer than five. Typical
    words are those that a topic uses most, most used first. Tweets without a
    readable date form a month of their own, null.
    """
    text = F.regexp_replace(F.coalesce("tweet", F.lit("")), r"https?://\S+|@\S+", " ")
    tweets = checkpointed(snapshot.select(F.trunc(tweet_day(), "month").alias("month"), text.alias("text")))
    empty = tweets.sparkSession.createDataFrame([], "month date, topic int, words array<string>, tweets double, share double")
    prepare = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}{3,}", gaps=False, toLowercase=True),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 15, minDF=5, maxDF=0.25)])
    if tweets.limit(1).count() == 0:
        return empty
    prepared = prepare.fit(tweets)
    vocabulary = prepared.stages[1].vocabulary
    if not vocabulary:
        return empty
    counted = checkpointed(prepared.transform(tweets).select("month", "features"))
    model = LDA(k=topics, maxIter=passes, seed=seed, optimizer="online").fit(counted)
    # A few words per topic, whatever the number of tweets.
    typical = {row.topic: [vocabulary[i] for i in row.termIndices] for row in model.describeTopics(words).collect()}
    names = F.create_map(*[part for k, found in typical.items() for part in (F.lit(k), F.array(*[F.lit(w) for w in found]))])
    mixed = model.transform(counted).where(F.aggregate(vector_to_array("topicDistribution"), F.lit(0.0), lambda a, b: a + b) > 0)
    shares = mixed.select("month", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "part"))
    monthly = shares.groupBy("month", "topic").agg(F.sum("part").alias("tweets"), F.avg("part").alias("share"))
    return monthly.select("month", "topic", names[F.col("topic")].alias("words"), "tweets", "share")


# ---------------------------------------------------------------- entry points taking (spark, tables)

def covid_cases_tweet_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Correlation of daily tweets with daily new cases at lags of up to four weeks."""
    daily = continent_daily_cases(type_covid_lines(read_input(spark, tables, "covid_daily")))
    cases = daily.groupBy("day").agg(F.sum("new_cases").alias("cases")).where(F.col("cases").isNotNull())
    snapshot = tweet_snapshot(clean_tweets(read_input(spark, tables, "tweet_rows")))
    tweets = snapshot.select(tweet_day().alias("day")).where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("tweets"))
    return lag_correlations(cases, tweets)


def tweet_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Topics of the snapshot's tweets, their typical words and their share per month."""
    return topics_over_time(tweet_snapshot(clean_tweets(read_input(spark, tables, "tweet_rows"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)

COVID_CASES_TWEET_LAG_SQL = f"""
WITH cases AS (SELECT day, CAST(sum(new_cases) AS DOUBLE) AS cases FROM ({COVID_CONTINENT_DAILY_CASES_SQL})
               GROUP BY day HAVING sum(new_cases) IS NOT NULL),
counted AS (SELECT CAST(TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS n
            FROM ({TWEET_SNAPSHOT_SQL}) GROUP BY 1 HAVING day IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counted),
tweets AS (SELECT day, CAST(coalesce(n, 0) AS DOUBLE) AS tweets FROM days LEFT JOIN counted USING (day))
SELECT CAST(tweets.day - cases.day AS INTEGER) AS lag_days, count(*) AS days,
       CASE WHEN min(cases) < max(cases) AND min(tweets) < max(tweets) THEN corr(cases, tweets) END AS correlation
FROM cases JOIN tweets ON tweets.day - cases.day BETWEEN -28 AND 28 GROUP BY 1
"""
