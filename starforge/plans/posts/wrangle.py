"""Cleaning and merging the post archive with its counters and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import anchor_text, capitalize, first_qualifying, json_fields, parse_timestamp, replace_pattern
from starforge.operators.reshape import collapse_flags, unpivot

STAGES = ("doggo", "floofer", "pupper", "puppo")
NO_STAGE = "None"
NO_NAME = "None"
UNKNOWN_BREED = "Unknown"
PREDICTIONS = (("p1", "p1_conf", "p1_dog"), ("p2", "p2_conf", "p2_dog"), ("p3", "p3_conf", "p3_dog"))


def original_posts(archive: DataFrame) -> DataFrame:
    """Drop reposts, replies and posts without an image link."""
    return archive.where(F.col("retweeted_status_id").isNull() & F.col("in_reply_to_status_id").isNull()
                         & F.col("expanded_urls").isNotNull())


def clean_posts(archive: DataFrame) -> DataFrame:
    """Original posts with names, time, source and stage fixed.

    Lower-case words caught as names become 'None'; the time is parsed as UTC;
    the source keeps only its link text; the four stage columns collapse into
    the greatest of them.
    """
    kept = original_posts(archive)
    staged = collapse_flags(kept, STAGES, "stage")
    return staged.select(
        "tweet_id",
        parse_timestamp("timestamp").alias("timestamp"),
        anchor_text("source").alias("source"),
        "text", "rating_numerator", "rating_denominator",
        replace_pattern("name", "[a-z]+", NO_NAME).alias("name"),
        "stage")


def breed_choice(predictions: DataFrame) -> DataFrame:
    """Per post: image link and number, and the first prediction flagged as a dog,
    else ('Unknown', 0.0); confidences are never compared."""
    pick = first_qualifying(PREDICTIONS, UNKNOWN_BREED, 0.0)
    return predictions.select("tweet_id", "jpg_url", "img_num", pick.alias("__pick")).select(
        "tweet_id", "jpg_url", "img_num",
        capitalize(F.col("__pick.label")).alias("breed"), F.col("__pick.score").alias("confidence"))


def post_master(clean: DataFrame, counters: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per clean post, left-joined to its counters and chosen prediction.

    Counters fetched twice collapse to their greatest values before the join, so
    the join never fans out.
    """
    counts = counters.groupBy("id").agg(F.max("retweet_count").alias("retweets"),
                                        F.max("favorite_count").alias("likes"))
    joined = (clean.join(counts, clean.tweet_id == counts.id, "left").drop("id")
                   .join(breed_choice(predictions), "tweet_id", "left"))
    return joined.select(
        F.col("tweet_id").alias("Tweet_Id"), F.col("timestamp").alias("Timestamp"), F.col("source").alias("Source"),
        F.col("text").alias("Text"), F.col("rating_numerator").alias("Rating_Numerator"),
        F.col("rating_denominator").alias("Rating_Denominator"), F.col("name").alias("Dog_Name"),
        F.col("stage").alias("Dog_Stage"), F.col("retweets").alias("Retweets"), F.col("likes").alias("Likes"),
        F.col("jpg_url").alias("Image_URL"), F.col("img_num").alias("Image_Number"),
        F.col("breed").alias("Dog_Breed"), F.col("confidence").alias("Breed_Prediction_Confidence"))


def post_stages(archive: DataFrame) -> DataFrame:
    """``(tweet_id, stage)`` for every stage that an original post carries; 'None' for a post without any."""
    carried = {c: F.nullif(c, F.lit(NO_STAGE)) for c in STAGES}
    none = F.when(F.coalesce(*carried.values()).isNull(), NO_STAGE)
    wide = original_posts(archive).select("tweet_id", *[value.alias(c) for c, value in carried.items()], none.alias("none"))
    return unpivot(wide, ["tweet_id"], [*STAGES, "none"], "column", "stage").where("stage is not null").select("tweet_id", "stage")


def counters_from_documents(documents: DataFrame) -> DataFrame:
    """Post id, reposts and likes out of ``documents (value)``, one JSON text each; only top-level fields count."""
    fields = json_fields("value", "id BIGINT, retweet_count BIGINT, favorite_count BIGINT")
    return documents.select(fields.alias("d")).select(F.col("d.id").alias("tweet_id"), "d.retweet_count", "d.favorite_count")
