"""Author profiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["username", "display_name", "verified", "user_location", "user_description"]


def _runs(df: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Number the unbroken runs of equal profiles, from 1, in ``order`` within each group."""
    w = Window.partitionBy(*within).orderBy(*order)
    profile = F.struct(*PROFILE)
    starts = (F.row_number().over(w) == 1) | ~profile.eqNullSafe(F.lag(profile).over(w))
    return df.withColumn("_starts", starts.cast("int")).withColumn("version", F.sum("_starts").over(w).cast("int"))


def author_profile_history(posts: DataFrame) -> DataFrame:
    """Dated versions of each author's profile, so that renamed authors stay one author.

    A version is an unbroken run of an author's posts with the same profile; returning
    to an earlier profile starts a new one. Runs are found within each hour first and
    joined up per author afterwards, so no task sorts all posts of a busy account.
    """
    own = posts.where(F.col("user_id").isNotNull()).withColumn("_hour", F.date_trunc("hour", "created_at"))
    at = F.struct("created_at", "tweet_id")
    parts = (
        _runs(own, ["user_id", "_hour"], ["created_at", "tweet_id"])
        .groupBy("user_id", "_hour", "version", *PROFILE)
        .agg(F.min(at).alias("_first"), F.count(F.lit(1)).alias("_posts"), F.max_by("followers_count", at).alias("_followers"))
        .drop("version")
    )
    versions = (
        _runs(parts, ["user_id"], ["_first"])
        .groupBy("user_id", "version", *PROFILE)
        .agg(
            F.min("_first.created_at").alias("valid_from"),
            F.sum("_posts").alias("post_count"),
            F.max_by("_followers", "_first").alias("followers_count"),
        )
    )
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "user_id", "version", *PROFILE, "valid_from", "valid_to", "post_count", "followers_count"
    )
