"""Post engagement: likes and comments by profile, bucket, day and rank, and their correlation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.stats import guarded_corr
from farelens.operators.measures import grouped, row_counts, sorted_head


def engagement_by_profile(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean likes and comments per profile name over posts joined to every record of their profile.

    Posts are summed up per profile before the join, so a profile with very many posts joins as one row.
    """
    sums = grouped(posts, ["profile_id"], likes=F.sum("numbr_likes"), n_likes=F.count("numbr_likes"),
                   comments=F.sum("number_comments"), n_comments=F.count("number_comments"))
    return grouped(sums.join(profiles.select("profile_id", "profile_name"), "profile_id"), ["profile_name"],
                   avg_likes=F.try_divide(F.sum("likes"), F.sum("n_likes")),
                   avg_comments=F.try_divide(F.sum("comments"), F.sum("n_comments")))


def _latest(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of the record with the highest ``sid`` per ``key``."""
    newest = records.groupBy(key).agg(F.max(F.struct("sid", *columns)).alias("newest"))
    return newest.select(key, *[F.col("newest")[c].alias(c) for c in columns])


def newest_posts(posts: DataFrame) -> DataFrame:
    """One whole row per ``post_id``: the record with the highest ``sid``."""
    newest = posts.groupBy("post_id").agg(F.max_by(F.struct(*posts.columns), "sid").alias("newest"))
    return newest.select("newest.*")


def engagement_rate(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean likes plus comments per hundred followers, from the latest record of each post and profile.

    Profiles without posts and posts without a known profile are left out; the rate is NULL where
    a mean is missing or the profile has no followers.
    """
    per_profile = grouped(_latest(posts, "post_id", ["profile_id", "numbr_likes", "number_comments"]), ["profile_id"],
                          posts=F.count(F.lit(1)), avg_likes=F.avg("numbr_likes"), avg_comments=F.avg("number_comments"))
    known = _latest(profiles.where(F.col("profile_id").isNotNull()), "profile_id", ["profile_name", "followers"])
    rate = F.when(F.col("followers") > 0, (F.col("avg_likes") + F.col("avg_comments")) * 100 / F.col("followers"))
    return known.join(per_profile, "profile_id").select(
        "profile_id", "profile_name", "followers", "posts", "avg_likes", "avg_comments", rate.alias("engagement_rate"))


HASHTAG = r"#([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{M}_]*)"


def _hashtags() -> Column:
    """The different hashtags of a caption in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all("description", F.lit(HASHTAG), F.lit(1)), F.lower))


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    """Posts per hashtag of their captions, whatever its case, with their mean likes and comments.

    A post counts once per hashtag however often it repeats it.
    """
    used = posts.where(F.col("description").contains("#")).select("numbr_likes", "number_comments", F.explode(_hashtags()).alias("hashtag"))
    return grouped(used, ["hashtag"], posts=F.count(F.lit(1)), avg_likes=F.avg("numbr_likes"), avg_comments=F.avg("number_comments"))


def hashtag_rules(posts: DataFrame, min_share: Fraction = Fraction(1, 100), min_confidence: float = 0.5) -> DataFrame:
    """Which hashtag tends to come with which others: ``antecedent``, ``consequent``, ``posts``, ``confidence``, ``lift``.

    Only posts with hashtags count. A rule needs all of its hashtags together in at least ``min_share`` of them, and the
    consequent in at least ``min_confidence`` of those with the antecedent. Frequent sets are found by Spark's parallel
    FP-growth, which groups posts by their rarer hashtags, so no pair of hashtags is ever listed for its own sake.
    """
    tagged = posts.where(F.col("description").contains("#")).select(_hashtags().alias("items")).where(F.size("items") > 0)
    total = tagged.count()
    least = max(1, -(-total * min_share.numerator // min_share.denominator))  # posts, rounded up
    found = FPGrowth(minSupport=max(0.0, least - 0.5) / max(total, 1), minConfidence=min_confidence).fit(tagged).associationRules
    return found.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                        F.round(F.col("support") * total).cast("bigint").alias("posts"), "confidence", "lift")


def engagement_by_record(merged: DataFrame) -> DataFrame:
    """Distinct merged rows, with their likes and comments repeated as doubles.

    Grouping by every column, measures included, amounts to deduplication; the means are the
    group's own values.
    """
    return grouped(merged, merged.columns, avg_likes=F.avg("numbr_likes"),
                   avg_comments=F.avg("number_comments"))


def engagement_by_likes_bucket(posts: DataFrame) -> DataFrame:
    """Mean likes and comments for posts under ten likes ('<10') and all others ('>10').

    The '>10' bucket also takes exactly ten likes and NULL likes.
    """
    bucket = F.when(F.col("numbr_likes") < 10, F.lit("<10")).otherwise(F.lit(">10"))
    return grouped(posts, [bucket.alias("likes_buckets")], avg_likes=F.avg("numbr_likes"),
                   avg_comments=F.avg("number_comments"))


def likes_comments_frequency(posts: DataFrame) -> DataFrame:
    """Number of posts per (likes, comments) pair, NULL being a value of its own."""
    return row_counts(posts, ["numbr_likes", "number_comments"])


def engagement_by_date(posts: DataFrame) -> DataFrame:
    """Daily mean likes and comments by post creation date."""
    return grouped(posts, ["cts"], avg_numbr_likes=F.avg("numbr_likes"),
                   avg_number_comments=F.avg("number_comments"))


def top_profiles(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` profiles with the most posts, then the most summed likes."""
    per_profile = grouped(posts, ["profile_id"], num_posts=F.count(F.lit(1)),
                          total_likes=F.sum(F.col("numbr_likes").cast("bigint")))
    return sorted_head(per_profile, [F.desc("num_posts"), F.desc_nulls_last("total_likes"),
                                     F.asc_nulls_first("profile_id")], n)


def top_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` posts with the most likes, then the most comments (NULLs last)."""
    return sorted_head(posts.select("post_id", "numbr_likes", "number_comments"),
                       [F.desc_nulls_last("numbr_likes"), F.desc_nulls_last("number_comments"),
                        F.asc("post_id")], n)


def engagement_correlation(posts: DataFrame) -> DataFrame:
    """Pearson correlation of likes and comments: over complete pairs, and with NULL read as 0."""
    likes, comments = F.col("numbr_likes"), F.col("number_comments")
    return posts.agg(
        guarded_corr(likes, comments).alias("corr_pairwise"),
        guarded_corr(F.coalesce(likes, F.lit(0)), F.coalesce(comments, F.lit(0))).alias("corr_zero_filled"),
    )
