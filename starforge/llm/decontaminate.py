"""Find benchmark passages in documents, tolerant of substituted words.

Fixed masks hash some words of every window and ignore the others, so a passage with a changed word
still shares a hash wherever the change falls on an ignored place.  The masks for each length of passage are chosen so
that one of them avoids the changed words wherever they are.  Equal hashes align a document with a benchmark item; the
aligned words around the hit then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.joins import small_side
from starforge.session import checkpoint_dir
from starforge.sources.tables import read_table

OVERLAP_WORDS = 13
LEAST_EQUAL = 0.8
#: By least words of the passage.  Two words may differ from 10 words on, one from 5 on, none below.
MASKS = {13: ("11101011", "110100111"), 10: ("11111", "110111", "11001011"), 8: ("11111", "110111"), 6: ("1111", "11011"), 5: ("111", "1011"),
         4: ("1111",), 3: ("111",), 2: ("11",), 1: ("1",)}
EXACT_WORDS = 4


def words_of(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def masks_for(lengths: list[int]) -> dict[str, list[int]]:
    """The masks that find passages of these lengths, each with the lengths it serves."""
    served: dict[str, list[int]] = {}
    for length in sorted(lengths):
        for mask in MASKS[max(least for least in MASKS if least <= length)]:
            served.setdefault(mask, []).append(length)
    return served


def seeds_of(words: str, masks: dict[str, list[int]], passage: Column | None = None) -> Column:
    """One hash per mask and window start, as one array: the masks' hashes of a start stand side by side.

    A hash is null where the mask reaches past the end, or does not serve the length ``passage``.
    """
    codes, size = F.col(words), F.size(words)

    def at(start: Column) -> Column:
        return F.array(*[F.when((start + len(mask) <= size) & (F.lit(True) if passage is None else passage.isin(lengths)),
                                F.xxhash64(F.lit(k), *[F.get(codes, start + i) for i, used in enumerate(mask) if used == "1"]))
                         for k, (mask, lengths) in enumerate(masks.items())])

    starts = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, at))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, equal_words, compared_words)``: documents that hold a passage of a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.  A leak is a stretch of 13 aligned words, or the
    whole item if that is shorter, of which at least 80 percent are equal; case and punctuation do not count.
    The row tells the best alignment's equal words and the words it compares.  An item
    without words matches nothing.  Null and empty texts, and rows without an id, give no rows; repeated rows change nothing.
    """
    checkpoint_dir(docs.sparkSession)
    length = F.least(F.lit(OVERLAP_WORDS), F.size("item_words"))
    items = (benchmark.where("item_id is not null").select("item_id", words_of("text").alias("item_words")).where(F.size("item_words") > 0)
             .distinct().withColumn("item_code", F.xxhash64("item_words")))
    masks = masks_for([row[0] for row in items.select(length).distinct().collect()])
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    if not masks:
        return docs.join(items, F.lit(False)).selectExpr("doc_id", "item_id", "0 as equal_words", "0 as compared_words")
    marks = (items.dropDuplicates(["item_code"]).withColumn("codes", F.transform("item_words", lambda w: F.xxhash64(w)))
             .select("item_code", length.alias("length"), F.posexplode(seeds_of("codes", masks, length)).alias("item_place", "seed"))
             .where("seed is not null"))
    hashed = docs.select("doc_id", F.transform(words_of("text"), lambda w: F.xxhash64(w)).alias("codes"))
    # A seed covers all words of an exact item, so its first place in a document tells as much as all of them.
    shift = F.expr(f"(place - item_place) div {len(masks)}")
    hits = (hashed.select("doc_id", F.posexplode(seeds_of("codes", masks)).alias("place", "seed")).join(small_side(marks), "seed")
            .groupBy("doc_id", "item_code", F.when(F.col("length") > EXACT_WORDS, shift).alias("each")).agg(F.min(shift).alias("shift"))
            .drop("each").checkpoint())

    aligned = (docs.join(small_side(hits.select("doc_id").distinct()), "doc_id").select("doc_id", words_of("text").alias("words"))
               .join(hits, "doc_id").join(items, "item_code"))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - 1
    equal = F.transform(F.sequence(first, last), lambda i: (F.get("item_words", i) == F.get("words", i + F.col("shift"))).cast("int"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    stretch = F.exists(F.sequence(F.lit(1), F.size("equal") - F.col("length") + 1),
                       lambda i: total(F.slice("equal", i, F.col("length"))) >= F.ceil(F.col("length") * LEAST_EQUAL))
    return (aligned.where(last - first + 1 >= length).select("doc_id", "item_id", equal.alias("equal"), length.alias("length")).where(stretch)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(total(F.col("equal")).alias("equal_words"), F.size("equal").alias("compared_words"))).alias("best"))
            .select("doc_id", "item_id", "best.equal_words", "best.compared_words"))


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the whole table that holds a passage of any benchmark item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
