"""Engagement jobs: each loads ``posts`` (and ``profiles``) from a data folder and runs one analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import cleaning, engagement, joins, profile_versions, profiling
from farelens.sources.tables import load_hot_posts, load_posts, load_profiles

ENGAGEMENT_COLUMNS = ["numbr_likes", "number_comments"]


def merged_posts_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts joined to profile records on profile_id, clashing columns dropped (14 columns)."""
    return joins.merge_drop_clashes(load_posts(spark, data_dir), load_profiles(spark, data_dir))


def merged_posts_profiles_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts joined to profile records, clashing columns kept under df_ and pf_ (19 columns)."""
    return joins.merge_prefix_clashes(load_posts(spark, data_dir), load_profiles(spark, data_dir))


def join_profiles_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles joined to posts on profile_id, every column kept, clashing names prefixed."""
    return joins.join_on_key(load_profiles(spark, data_dir), load_posts(spark, data_dir),
                             "profile_id", left_prefix="pf_", right_prefix="df_")


def join_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts joined to profiles by an explicit key equality, both key columns kept."""
    posts = cleaning.prefix_columns(load_posts(spark, data_dir), ["sid", "cts", "description"], "df_")
    posts = posts.withColumnRenamed("profile_id", "post_profile_id")
    profiles = cleaning.prefix_columns(load_profiles(spark, data_dir), ["sid", "cts", "description"], "pf_")
    profiles = profiles.withColumnRenamed("profile_id", "profile_profile_id")
    return joins.join_on_condition(posts, profiles, "post_profile_id", "profile_profile_id")


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with the serial of every profile record of its profile_id, as profile_sid."""
    return joins.join_lookup(load_posts(spark, data_dir), load_profiles(spark, data_dir),
                             "profile_id", ["sid"], ["profile_sid"])


def engagement_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes and comments per profile name over merged posts and profiles."""
    return engagement.engagement_by_profile(load_posts(spark, data_dir), load_profiles(spark, data_dir))


def engagement_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merged rows with their likes and comments as means."""
    return engagement.engagement_by_record(merged_posts_profiles(spark, data_dir))


def engagement_by_likes_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean likes and comments for posts under ten likes and for all others."""
    return engagement.engagement_by_likes_bucket(load_posts(spark, data_dir))


def likes_comments_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint frequency of like and comment counts."""
    return engagement.likes_comments_frequency(load_posts(spark, data_dir))


def engagement_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean likes and comments by post creation date."""
    return engagement.engagement_by_date(load_posts(spark, data_dir))


def top_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 profiles with the most posts, then the most likes."""
    return engagement.top_profiles(load_posts(spark, data_dir))


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 posts with the most likes, then the most comments."""
    return engagement.top_posts(load_posts(spark, data_dir))


def post_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL post caption, untruncated."""
    return cleaning.post_descriptions(load_posts(spark, data_dir))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of likes and comments, pairwise and with NULL read as zero."""
    return engagement.engagement_correlation(load_posts(spark, data_dir))


def describe_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and extremes of likes and comments."""
    return profiling.describe_numeric(load_posts(spark, data_dir), ENGAGEMENT_COLUMNS)


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of likes and comments with approximate quartiles."""
    return profiling.summary_quartiles(load_posts(spark, data_dir), ENGAGEMENT_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of NULLs in every post column, as one wide row."""
    return profiling.null_counts(load_posts(spark, data_dir))


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per follower of every profile, by the latest records."""
    return engagement.engagement_rate(load_posts(spark, data_dir), load_profiles(spark, data_dir))


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, mean likes and mean comments per hashtag."""
    return engagement.hashtag_engagement(load_posts(spark, data_dir))


def salted_merge_posts_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of a table with very active profiles joined to profile records (14 columns)."""
    return joins.salted_merge(load_hot_posts(spark, data_dir), load_profiles(spark, data_dir))


def hashtag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that tend to come with others."""
    return engagement.hashtag_rules(load_posts(spark, data_dir))


def posts_with_profile_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with the profile record that was current on its day."""
    return profile_versions.posts_with_profile_then(load_posts(spark, data_dir), load_profiles(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every profile with the period in which it held, worked out at once."""
    return profile_versions.fold_versions(profile_versions.latest_of_day(load_profiles(spark, data_dir))).drop("records")
