"""Document fingerprints by consistent weighted sampling.

A document is a bag of lower-case words, each weighted by its count.  A sample draws gamma variates for every distinct
word, which cut its possible weights into steps, and keeps the word and step of least rank.  Two documents keep the same
pair with a probability equal to their generalised Jaccard similarity (summed smaller weights over summed greater
weights).  Each of the ``SAMPLES`` samples draws over all words of the document; the share of equal samples is the estimate.

Everything is DataFrame expressions over documents kept in ranges of neighbouring ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.ranges import range_edges, range_of
from starforge.sources.tables import read_table

SAMPLES = 64
CODE_BITS = 20
#: Ranks are logarithms between -256 and 256, kept as fixed-point numbers with this many bits after the point.
RANK_RANGE, RANK_BITS = 256.0, 34
RANGE_BYTES = 16 << 20
SPACES = r"[\x20\x09-\x0D]+"


def likeness(left: Column, right: Column) -> Column:
    """Share of equal samples among those that either document has; two documents without words are alike."""
    either = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a >= 0) | (b >= 0)), lambda used: used))
    both = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a >= 0) & (a == b)), lambda same: same))
    return F.when(either == 0, 1.0).otherwise(both / either)


def as_text(codes: Column) -> Column:
    """Samples as fixed-width hexadecimal; a text without words shows dots."""
    width = CODE_BITS // 4
    return F.array_join(F.transform(codes, lambda c: F.when(c < 0, "." * width).otherwise(F.lower(F.lpad(F.hex(c), width, "0")))), "")


def neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ids with ``place`` in its range, and the following document's text as ``next_text``.

    The order is by falling doc_id; the first document follows the last.  The document that follows a range's last
    one is repeated at the end of that range with ``guest`` set.  Each range is about one task's work.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    edges = range_edges(docs, "doc_id", 1 + size // RANGE_BYTES)
    count = max(1, len(edges))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", range_of("doc_id", edges))
    last = F.get(F.lit(edges or [0]), F.col("own")) == F.col("doc_id")
    home = F.struct(F.col("own").alias("range"), F.lit(0).alias("guest"))
    visit = F.struct(((F.col("own") + 1) % count).cast("int").alias("range"), F.lit(1).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_first("doc_id"), "text")
    return (own.select("doc_id", "text", F.inline(F.when(last, F.array(home, visit)).otherwise(F.array(home)))).where("range is not null")
            .repartition(count, "range")
            .withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order)))


def draw(sample: int, term: Column, log_weight: Column) -> Column:
    """One term's draw for one sample: its rank in the upper bits, its code in the lower; a document keeps the least.

    ``rate`` and ``race`` are gamma variates of shape 2 and ``shift`` is uniform, all fixed by term and sample.  They cut
    the weights into steps; equal terms whose weights fall into the same step draw alike.
    """
    part = lambda bits, start, width: (F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)
    first, second = F.xxhash64(F.lit(sample), term), F.xxhash64(term, F.lit(sample))
    rate, shift = -F.ln(part(first, 0, 21) * part(first, 21, 21)), part(first, 42, 22)
    race = -F.ln(part(second, 0, 32) * part(second, 32, 32))
    step = F.floor(log_weight / rate + shift)
    rank = F.ln(race) - rate * (step - shift + 1)
    code = F.xxhash64(term, step).bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    return F.shiftleft(((rank + RANK_RANGE) * float(1 << RANK_BITS)).cast("long"), CODE_BITS).bitwiseOR(code)


def weighted_samples(terms: DataFrame) -> DataFrame:
    """``(range, bag, samples)`` for every bag in ``terms (range, bag, term, weight)``, which holds each term of a bag once.

    ``term`` is a 64-bit hash and ``weight`` any positive number, whole or not; terms without weight do not count.  Bags of
    one range share the draws of equal terms and weights, so a range must be small enough for one task.
    """
    shared = terms.where("weight > 0").groupBy("range", "term", "weight").agg(F.collect_list("bag").alias("bags"))
    # The lambda keeps this step out of whole-stage code, whose single method would be too long to be compiled.
    drawn = (shared.withColumn("log_weight", F.ln(F.col("weight")))
             .select("range", F.transform("bags", lambda bag: bag).alias("bags"),
                     F.array(*[draw(s, F.col("term"), F.col("log_weight")) for s in range(SAMPLES)]).alias("draws")))
    least = (drawn.select("range", "draws", F.explode("bags").alias("bag"))
             .groupBy("range", "bag").agg(*[F.min(F.get("draws", F.lit(s))).alias(f"s{s}") for s in range(SAMPLES)]))
    codes = F.array(*[F.col(f"s{s}").bitwiseAND(F.lit((1 << CODE_BITS) - 1)) for s in range(SAMPLES)])
    return least.select("range", "bag", codes.alias("samples"))


def fingerprint_samples(texts: DataFrame) -> DataFrame:
    """``(range, bag, samples)`` for every text with words in ``texts (range, bag, text)``."""
    words = texts.select("range", "bag", F.explode(F.split(F.lower("text"), SPACES)).alias("word")).where("word <> ''")
    terms = words.select("range", "bag", F.xxhash64("word").alias("term")).groupBy("range", "bag", "term").agg(F.count("*").alias("weight"))
    return weighted_samples(terms)


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs (doc_id, text)`` and of an edited form of each, with their likeness.

    The edit replaces the last third of the characters by the start of the next document's text, in the order of
    falling doc_id.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    A null text is empty; texts without words have equal fingerprints.  Rows with a null doc_id share the range of the
    greatest ids and stand before them, but the last document is followed by the greatest id that is not null.  Repeated
    rows follow each other; an empty table gives an empty result.
    """
    placed = neighbours(docs)
    cut = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - cut), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    placed = placed.withColumn("edited", edited)
    own, changed = (F.struct((2 * F.col("place") + v).alias("bag"), F.col(n).alias("text")) for v, n in enumerate(("text", "edited")))
    samples = fingerprint_samples(placed.select("range", F.inline(F.when(F.col("guest") == 1, F.array(own)).otherwise(F.array(own, changed)))))
    pairs = (samples.groupBy("range", F.shiftright("bag", 1).alias("place"))
             .agg(*[F.max(F.when(F.col("bag") % 2 == v, F.col("samples"))).alias(n) for v, n in enumerate(("own", "changed"))]))
    empty = F.array(*[F.lit(-1).cast("long")] * SAMPLES)
    facts = placed.select("range", "place", "guest", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"))
    joined = facts.join(pairs, ["range", "place"], "left").withColumns({"own": F.coalesce("own", empty), "changed": F.coalesce("changed", empty)})
    following = F.lead("own").over(Window.partitionBy("range").orderBy("place"))
    return (joined.withColumn("next", following).where("guest = 0")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next")))


def compared_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited form."""
    return compare_fingerprints(read_table(spark, tables_dir, "documents"))
