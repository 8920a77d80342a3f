"""Profiles over time: which version of a profile held when, and what it looked like on the day of a post.

A profile is recorded again from time to time. Neighbouring records with equal values are one version.
The stored history keeps, with each version, the days of its records, so a further delivery can
split, extend or join versions without the records it was made from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.versions import latest_version, write_version

VALUES = ["profile_name", "firstname_lastname", "description", "following", "followers", "n_posts", "url", "is_business_account"]


def latest_of_day(profiles: DataFrame) -> DataFrame:
    """The record with the highest ``sid`` of each profile and day; records without profile or day are left out."""
    known = profiles.where("profile_id is not null and cts is not null")
    columns = [c for c in profiles.columns if c not in ("profile_id", "cts")]
    best = known.groupBy("profile_id", "cts").agg(F.max_by(F.struct(*columns), "sid").alias("best"))
    return best.select("profile_id", "cts", *[F.col("best")[c].alias(c) for c in columns])


def fold_versions(records: DataFrame) -> DataFrame:
    """Versions of profiles with ``valid_from``, ``valid_to`` (open for the current one), their values and ``records``.

    ``records``: one row per ``profile_id`` and ``cts`` with ``sid`` and the values. A profile that returns to earlier
    values starts a new version.
    """
    by_day = Window.partitionBy("profile_id").orderBy("cts")
    values = F.struct(*VALUES)
    same = F.lag(values).over(by_day).eqNullSafe(values) & (F.row_number().over(by_day) > 1)
    numbered = records.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(by_day))
    versions = numbered.groupBy("profile_id", "version").agg(
        F.min("cts").alias("valid_from"), F.first(values).alias("held"), F.array_sort(F.collect_list(F.struct("cts", "sid"))).alias("records"))
    until = F.lead("valid_from").over(Window.partitionBy("profile_id").orderBy("valid_from"))
    return versions.select("profile_id", "valid_from", until.alias("valid_to"), "held.*", "records")


def unfold_versions(history: DataFrame) -> DataFrame:
    """The records that a history was made from, one per profile and day."""
    return history.select("profile_id", F.explode("records").alias("record"), *VALUES).select("profile_id", "record.cts", "record.sid", *VALUES)


def update_profile_history(spark: SparkSession, delivery: DataFrame, store_dir: str) -> DataFrame:
    """Take profile records into the history stored in ``store_dir``, and return the history.

    Records may come in any order and grouping, also for days that the history has passed already.
    Only profiles with a record that tells something new are worked out again. The result is written
    as a new version of the whole table; readers see it once it is complete. A delivery that was taken
    in before changes nothing and writes nothing.
    """
    arrived = latest_of_day(delivery).select("profile_id", "cts", "sid", *VALUES)
    stored = latest_version(spark, store_dir)
    if stored is None:
        write_version(fold_versions(arrived), store_dir, 1, uuid.uuid4().hex)
        return latest_version(spark, store_dir)[1].drop("records")
    number, history = stored
    known = unfold_versions(history)
    seen = known.select("profile_id", "cts", F.col("sid").alias("known_sid"))
    fresh = arrived.join(seen, (arrived.profile_id == seen.profile_id) & (arrived.cts == seen.cts) & (arrived.sid <= seen.known_sid), "left_anti")
    if fresh.isEmpty():
        return history.drop("records")
    changed = fresh.select("profile_id").distinct()
    records = latest_of_day(known.join(changed, "profile_id", "left_semi").unionByName(fresh))
    updated = history.join(changed, "profile_id", "left_anti").unionByName(fold_versions(records))
    write_version(updated, store_dir, number + 1, uuid.uuid4().hex)
    return latest_version(spark, store_dir)[1].drop("records")


def posts_with_profile_then(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each post with the profile record that was current on its day, and NULLs where none was.

    A record holds from its day until the profile's next one, so at most one fits a post. The join is on the
    profile; a very active one is split over tasks by adaptive execution.
    """
    records = latest_of_day(profiles).select(
        F.col("profile_id").alias("pf_profile_id"), F.col("sid").alias("pf_sid"), F.col("cts").alias("pf_cts"),
        "profile_name", "following", "followers", "n_posts",
        F.lead("cts").over(Window.partitionBy("profile_id").orderBy("cts")).alias("pf_until"))
    held = ((F.col("profile_id") == F.col("pf_profile_id")) & (F.col("cts") >= F.col("pf_cts"))
            & (F.col("pf_until").isNull() | (F.col("cts") < F.col("pf_until"))))
    posts = posts.select("sid", "post_id", "profile_id", "cts", "numbr_likes", "number_comments")
    return posts.join(records, held, "left").drop("pf_profile_id", "pf_until")
