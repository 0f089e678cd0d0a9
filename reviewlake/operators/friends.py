"""What the friend network does: reviews that followed a friend's, and whom it points to.

Reviews of a business are never paired with each other. What counts for a review
is whether the earliest review of its business by any friend of its author came
before it. There are two ways to find that time: look up each friend at each
business the author reviewed, or go through everything that the friends reviewed.
Per author the shorter one is taken, so neither a very busy reviewer nor very
busy friends make it long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import friend_ids
from reviewlake.session import stored
from reviewlake.sources.ingest import with_clean


def first_by_friends(reviewed: DataFrame, friends: DataFrame) -> DataFrame:
    """(user_id, business_id, led_at): the earliest review by a friend of each business that a user reviewed.

    ``reviewed`` has one row (user_id, business_id, first_ts) per user and business, ``friends`` one (user_id, friend)
    per listed friend."""
    busy = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # Friends without reviews lead nobody.
    pairs = friends.join(busy.withColumnsRenamed({"user_id": "friend", "n": "friend_n"}), "friend")
    size = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_friends"), F.sum("friend_n").alias("friends_n"))
    ways = size.join(busy, "user_id").select("user_id", (F.col("n") * F.col("n_friends") <= F.col("friends_n")).alias("by_own"))
    pairs = pairs.select("user_id", "friend").join(ways, "user_id")
    theirs = reviewed.select(F.col("user_id").alias("friend"), "business_id", F.col("first_ts").alias("led_at"))
    own = reviewed.select("user_id", "business_id")
    looked_up = pairs.filter("by_own").join(own, "user_id").join(theirs, ["friend", "business_id"])
    gone_through = pairs.filter("not by_own").join(theirs, "friend").join(own, ["user_id", "business_id"], "left_semi")
    columns = ["user_id", "business_id", "led_at"]
    led = looked_up.select(*columns).unionByName(gone_through.select(*columns))
    return led.groupBy("user_id", "business_id").agg(F.min("led_at").alias("led_at"))


def word_of_mouth(r: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Per business: its reviews, and how many followed a review by a friend of their author."""
    reviewed = stored(r.groupBy("user_id", "business_id").agg(F.min("review_ts").alias("first_ts")), "reviewed")
    friends = raw_users.select("user_id", F.explode(friend_ids("friends", "user_id")).alias("friend"))
    led = first_by_friends(reviewed, friends)
    joined = r.select("user_id", "business_id", "review_ts").join(led, ["user_id", "business_id"], "left")
    counts = joined.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if(F.col("led_at") < F.col("review_ts")).alias("friend_led_reviews")
    )
    return counts.withColumn("friend_led_share", F.col("friend_led_reviews") / F.col("review_count"))


def friend_influence(raw_users: DataFrame, damping: float = 0.85, precise: float = 1e-8) -> DataFrame:
    """Each reviewer's share of the friend network's attention: reviewers pass theirs on to those they list.

    Reviewers who list nobody pass theirs to all alike. That only scales all scores, so the rounds leave it out and the
    sum is set to 1 at the end. Scores only grow from round to round; the rounds end when none grows by more than the
    part ``precise``, which leaves a far smaller error than a millionth."""
    users = raw_users.select("user_id")
    listed = raw_users.select("user_id", F.explode(friend_ids("friends", "user_id")).alias("friend"))
    listed = listed.join(users.withColumnRenamed("user_id", "friend"), "friend", "left_semi")
    count = listed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    links = stored(listed.join(count, "user_id").select("user_id", "friend", (damping / F.col("n")).alias("part")), "friend_links")

    def passed_on(scores: DataFrame) -> DataFrame:
        """Scores after one more round. A reviewer whom nobody lists has 1 and needs no row."""
        given = links.join(scores, "user_id", "left").select("friend", (F.col("part") * F.coalesce("score", F.lit(1.0))).alias("got"))
        return given.groupBy("friend").agg((F.sum("got") + 1).alias("score")).withColumnRenamed("friend", "user_id")

    scores = links.select("user_id", F.lit(1.0).alias("score")).limit(0)
    growth = 1.0
    while growth > precise:
        for _ in range(3):
            scores = passed_on(scores)
        after = passed_on(scores).withColumnRenamed("score", "after")
        both = stored(scores.join(after, "user_id"), "friend_scores")
        growth = both.agg(F.max(F.col("after") / F.col("score") - 1)).first()[0] or 0.0
        scores = both.select("user_id", F.col("after").alias("score"))
    everyone = users.join(scores, "user_id", "left").fillna(1.0, ["score"])
    total = everyone.agg(F.sum("score")).first()[0] or 1.0
    return everyone.select("user_id", (F.col("score") / F.lit(total)).alias("influence"))


# --- reference SQL (DuckDB, over the raw tables) ---------------------------------

WORD_OF_MOUTH_SQL = with_clean("clean_reviews") + """, listed AS (
    SELECT DISTINCT user_id, trim(f) AS friend FROM (SELECT user_id, unnest(string_split(friends, ',')) AS f FROM reviewer)
    WHERE trim(f) NOT IN ('', 'None') AND trim(f) <> user_id
), led AS (
    SELECT DISTINCT a.review_id FROM clean_reviews a JOIN listed l ON l.user_id = a.user_id
    JOIN clean_reviews b ON b.user_id = l.friend AND b.business_id = a.business_id AND b.review_ts < a.review_ts
)
SELECT business_id, count(*) AS review_count, count(led.review_id) AS friend_led_reviews,
    count(led.review_id) / count(*) AS friend_led_share
FROM clean_reviews LEFT JOIN led USING (review_id) GROUP BY business_id"""
