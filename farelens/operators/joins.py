"""Joins of posts to profile records on ``profile_id``.

All are inner equi-joins: NULL and unmatched keys vanish, and a key repeated on both sides
multiplies rows. No side is forced to broadcast. Spark broadcasts a side on its own only when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-checks that against the real shuffle size); otherwise both sides are shuffled on the key.
A hot key (one profile with a large share of posts) is handled by adaptive skew-join
splitting, or explicitly by ``salted_join``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.operators.cleaning import prefix_columns

CLASHING = ("cts", "sid", "description")
"""Columns that both posts and profiles carry besides the key."""

MERGED_POST_COLUMNS = ["sid_profile", "post_id", "location_id", "post_type", "numbr_likes",
                       "number_comments"]
MERGED_PROFILE_COLUMNS = ["profile_name", "firstname_lastname", "following", "followers",
                          "n_posts", "url", "is_business_account"]


def merge_drop_clashes(posts: DataFrame, profiles: DataFrame, key: str = "profile_id") -> DataFrame:
    """Join on ``key`` after dropping ``cts``, ``sid`` and ``description`` from both sides.

    Output: the key, six post columns, then seven profile columns (14 columns).
    """
    joined = posts.drop(*CLASHING).join(profiles.drop(*CLASHING), key, "inner")
    return joined.select(key, *MERGED_POST_COLUMNS, *MERGED_PROFILE_COLUMNS)


def merge_prefix_clashes(posts: DataFrame, profiles: DataFrame, key: str = "profile_id") -> DataFrame:
    """Join on ``key`` keeping clashing columns as ``df_*`` (post) and ``pf_*`` (profile).

    Selects 19 columns; the profile record serial is left out.
    """
    left = prefix_columns(posts, CLASHING, "df_")
    right = prefix_columns(profiles, CLASHING, "pf_")
    joined = left.join(right, key, "inner")
    return joined.select(
        key, "df_cts", "df_description", "df_sid", *MERGED_POST_COLUMNS,
        *MERGED_PROFILE_COLUMNS[:6], "pf_cts", "pf_description", "is_business_account",
    )


def join_on_key(left: DataFrame, right: DataFrame, key: str, left_prefix: str,
                right_prefix: str, clashing: Iterable[str] = CLASHING) -> DataFrame:
    """Join on ``key`` keeping every column of both sides, clashing names prefixed.

    The key appears once, then the other left columns, then the other right columns.
    """
    clashing = [c for c in clashing if c != key]
    l = prefix_columns(left, [c for c in clashing if c in left.columns], left_prefix)
    r = prefix_columns(right, [c for c in clashing if c in right.columns], right_prefix)
    return l.join(r, key, "inner")


def join_on_condition(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Join by an explicit equality of two key columns; both key columns survive."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def join_lookup(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str],
                renamed: Sequence[str] | None = None) -> DataFrame:
    """Attach chosen right-hand columns to each left row by ``key`` (inner join)."""
    renamed = list(renamed or cols)
    lookup = right.select(key, *[F.col(c).alias(n) for c, n in zip(cols, renamed)])
    return left.join(lookup, key, "inner")


def salted_join(left: DataFrame, right: DataFrame, key: str, salt_of: Sequence[str], min_share: float = 0.01,
                salts: int = 16) -> DataFrame:
    """Inner join on ``key`` that spreads the rows of hot keys over ``salts`` tasks.

    Hot keys hold at least ``min_share`` of the left rows, so there are at most 1 / ``min_share``
    of them, few enough to broadcast. Left rows of a hot key get a salt from a hash of the
    ``salt_of`` columns, so retries give the same salt; right rows of a hot key are repeated once
    per salt. Other keys keep salt 0 and are not repeated.
    """
    hot = F.broadcast(hot_keys(left, key, min_share).select(F.col(key).alias("__hot_key")))
    is_hot = F.col("__hot_key").isNotNull()
    salt = F.when(is_hot, F.pmod(F.xxhash64(*salt_of), F.lit(salts)).cast("int")).otherwise(F.lit(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted = left.join(hot, left[key] == F.col("__hot_key"), "left").withColumn("__salt", salt).drop("__hot_key")
    repeated = right.join(hot, right[key] == F.col("__hot_key"), "left").withColumn("__salt", F.explode(copies)).drop("__hot_key")
    return salted.join(repeated, [key, "__salt"], "inner").drop("__salt")


def salted_merge(posts: DataFrame, profiles: DataFrame, key: str = "profile_id") -> DataFrame:
    """``merge_drop_clashes`` for posts of which a few profiles own large shares."""
    joined = salted_join(posts.drop(*CLASHING), profiles.drop(*CLASHING), key, ["post_id", "numbr_likes", "number_comments"])
    return joined.select(key, *MERGED_POST_COLUMNS, *MERGED_PROFILE_COLUMNS)


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df``: at most ``1 / min_share`` keys."""
    counts = df.groupBy(key).count().withColumn("__one", F.lit(1))
    total = df.agg(F.count(F.lit(1)).alias("__total")).withColumn("__one", F.lit(1))
    # The total is one row, so attaching it to every key count is a broadcast of one row.
    return (counts.join(F.broadcast(total), "__one", "inner")
            .where(F.col(key).isNotNull() & (F.col("count") >= F.col("__total") * min_share))
            .select(key))
