"""Reports over the post archive and the master table: the numbers behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators import profile, quality
from starforge.operators.reshape import sample_rows
from starforge.plans.posts.wrangle import NO_NAME, NO_STAGE, STAGES, UNKNOWN_BREED, original_posts


def top_breeds(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent breeds other than 'Unknown'; ties by breed ascending."""
    breeds = master.where(F.col("Dog_Breed").isNotNull() & (F.col("Dog_Breed") != UNKNOWN_BREED))
    return (profile.top_categories(breeds, "Dog_Breed", k, "post_count")
            .select(F.col("Dog_Breed").alias("dog_breed"), "post_count"))


def stage_counts(master: DataFrame) -> DataFrame:
    staged = master.where(~F.col("Dog_Stage").eqNullSafe(NO_STAGE))
    return profile.value_counts(staged, "Dog_Stage", "post_count").withColumnRenamed("Dog_Stage", "dog_stage")


def most_confident_named(master: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` named posts with the most confident breed prediction; ties by id."""
    named = master.where(~F.col("Dog_Name").eqNullSafe(NO_NAME) & F.col("Breed_Prediction_Confidence").isNotNull())
    return (named.orderBy(F.col("Breed_Prediction_Confidence").desc(), F.col("Tweet_Id").asc()).limit(k)
            .select(F.col("Tweet_Id").alias("tweet_id"), F.col("Dog_Name").alias("dog_name"),
                    F.col("Dog_Breed").alias("dog_breed"), F.col("Breed_Prediction_Confidence").alias("confidence")))


def _engagement(master: DataFrame, key: str, out_key: str) -> DataFrame:
    return master.groupBy(key).agg(F.avg("Retweets").alias("mean_retweets"), F.avg("Likes").alias("mean_likes")) \
        .withColumnRenamed(key, out_key)


def top_breed_engagement(master: DataFrame, k: int = 10) -> DataFrame:
    """Mean reposts and likes of the ``k`` most frequent breeds (a k-row semi-join)."""
    top = top_breeds(master, k).select(F.col("dog_breed").alias("Dog_Breed"))
    chosen = master.join(F.broadcast(top), "Dog_Breed", "left_semi")
    return _engagement(chosen, "Dog_Breed", "dog_breed")


def stage_engagement(master: DataFrame) -> DataFrame:
    return _engagement(master, "Dog_Stage", "dog_stage")


def source_engagement(master: DataFrame) -> DataFrame:
    sourced = master.where(F.col("Source").isNotNull())
    return sourced.groupBy(F.col("Source").alias("source")).agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("Retweets").alias("mean_retweets"),
        F.avg("Likes").alias("mean_likes"))


def stage_shares(master: DataFrame) -> DataFrame:
    return (profile.category_shares(master, "Dog_Stage", "post_count")
            .withColumnRenamed("Dog_Stage", "dog_stage"))


def likes_reposts_correlation(master: DataFrame) -> DataFrame:
    return profile.pair_correlation(master, "Retweets", "Likes")


def post_sample(master: DataFrame, n: int = 5, seed: str = "42") -> DataFrame:
    return sample_rows(master, "Tweet_Id", n, seed)


def missing_counters(archive: DataFrame, counters: DataFrame) -> DataFrame:
    """Posts (before any cleaning) with no counter row."""
    return archive.select("tweet_id").join(counters.select(F.col("id").alias("tweet_id")), "tweet_id", "left_anti")


def multi_stage_posts(archive: DataFrame) -> DataFrame:
    """Posts carrying more than one stage flag (null counts as 'None')."""
    return quality.check_exclusive_flags(archive, "tweet_id", STAGES, NO_STAGE, limit=1)


def stage_melt_reconciliation(archive: DataFrame) -> DataFrame:
    """Stage counts before and after collapsing the four stage columns, in one pass."""
    kept = original_posts(archive)
    collapsed = F.greatest(*[F.col(s) for s in STAGES])
    none_before = F.lit(True)
    for s in STAGES:
        none_before = none_before & F.col(s).eqNullSafe(NO_STAGE)
    aggs = []
    for s in STAGES:
        aggs += [F.count_if(F.col(s) == s).alias(f"b_{s}"), F.count_if(collapsed == s).alias(f"a_{s}")]
    aggs += [F.count_if(none_before).alias("b_None"), F.count_if(collapsed == NO_STAGE).alias("a_None")]
    agg = kept.agg(*aggs)
    rows = [F.struct(F.lit(s).alias("stage"), F.col(f"b_{s}").cast("bigint").alias("before_count"),
                     F.col(f"a_{s}").cast("bigint").alias("after_count"))
            for s in (*STAGES, NO_STAGE)]
    out = agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("difference", F.col("before_count") - F.col("after_count"))


def column_profile(df: DataFrame) -> DataFrame:
    return profile.profile_columns(df)


