"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Each distinct set is written as a parity sketch: every shingle flips one bit of a very long bit
string.  The number of differing bits is at most the sets' symmetric difference, which a similarity
of 0.8 bounds by a ninth of the summed sizes.  Cut into more blocks than that bound, the sketches of
a linked pair agree in at least one block.  A block travels as the XOR of its set bits' 64-bit codes.
Sets of similar size share a band, and so the number of blocks.  Spark joins equal blocks, the pairs
are checked on the shingles themselves, and links are closed to components.

Leaving the same shingles out of every set only lowers differences, so the bound still holds.  The most
frequent shingles (licence lines, footers) are left out where a set has enough others; they would bring
unrelated documents together.  Sets made mostly of frequent shingles also join on their full sketches.

A block shared by many sets is first compared with a few of its sets only.  Sets that this already puts
in one component need no further comparison; all others of the block are then paired where their sizes
and the Hamming distance of short folded sketches allow a link.  Near sets share many blocks; a pair that already met
in one of the blocks just before is not offered again.  Sketches with a bit per shingle rule out most other pairs
before the shingles themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.joins import small_side
from starforge.llm.words import Words, mix, slices, window_hashes
from starforge.session import checkpoint_dir
from starforge.sources.tables import read_table

SHINGLE_WORDS = 5
FREQUENT_USES = 12
FREQUENT_SHINGLES = 1_000_000
LEADERS = 3
FOLDED_WORDS = 8
EARLIER_BLOCKS = 8
SLICE_BYTES = 4 << 20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle codes, ascending; a text shorter than a shingle is one shingle."""
    words = Words(texts)
    hashes = words.hashes(fold_case=True)
    starts, codes = window_hashes(hashes, words.bounds, SHINGLE_WORDS)
    cuts = np.searchsorted(starts, words.bounds)
    for row, count in enumerate(words.counts().tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(codes[cuts[row]:cuts[row + 1]])
        elif count:
            own = hashes[words.bounds[row]:words.bounds[row + 1]]
            places = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield mix(mix(own + places).sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def set_code(codes: np.ndarray) -> np.ndarray:
    """One code for a whole set, whatever the order of its members."""
    return mix(mix(codes ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(codes)))


def bands(size: int) -> Iterator[int]:
    """Greatest set size of each band in which a set can meet a partner.

    A band holds the pairs whose larger set has more than half of ``top`` and at most ``top`` shingles.
    """
    top = 1 << (size - 1).bit_length()
    yield top
    if 5 * size >= 4 * (top + 1):
        yield 2 * top


def block_keys(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Join keys of one set's sketch blocks, over its bands.

    A partner differs in at most ``bound`` blocks, so the first ``bound + 1`` filled blocks suffice: the set
    whose list ends earlier finds an equal block within the other's list.  A set with too few filled blocks
    without its ``frequent`` shingles keys its full sketch as well, and that one's empty blocks if need be.
    """
    size, keys = len(codes), []
    rare = codes[~np.isin(codes, frequent, assume_unique=True)] if len(frequent) else codes
    for top in bands(size):
        blocks = 2 * top // 9 + top // 64 + 3
        bound = (size + min(top, 5 * size // 4)) // 9
        for kind, members in enumerate((rare, codes)):
            block = (members >> np.uint64(17)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            filled, first = np.unique(block[order], return_index=True)
            place = mix(np.arange(blocks, dtype=np.uint64) * np.uint64(1 << 24) + np.uint64(2 * top.bit_length() + kind))
            if len(filled):
                keys.append(mix(np.bitwise_xor.reduceat(members[order], first) ^ place[filled])[:bound + 1])
            if len(filled) > bound:
                break
        else:
            keys.append(mix(np.delete(place, filled) + np.uint64(1)))
    return np.concatenate(keys)


def document_sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, set, n_shingles, repeated)``: equal sets have equal ``set`` codes, an empty set a null code.

    ``repeated`` counts, on one row per task slice, the shingles that several of the slice's distinct sets share.
    """
    counted = pa.struct([("code", pa.int64()), ("uses", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = list(shingle_sets(part.column("text")))
                codes = np.concatenate([set_code(s) for s in sets]).view(np.int64)
                sizes = np.array([len(s) for s in sets])
                shared, uses = np.unique(np.concatenate([sets[i] for i in np.unique(codes, return_index=True)[1]]), return_counts=True)
                shared, uses = shared[uses > 1].view(np.int64), uses[uses > 1]
                ends = np.full(len(sets) + 1, len(shared), np.int32)
                ends[0] = 0
                repeated = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(shared), pa.array(uses)], fields=list(counted)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes, mask=sizes == 0), pa.array(sizes), repeated],
                                                 names=["doc_id", "set", "n_shingles", "repeated"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, set long, n_shingles long, repeated array<struct<code: long, uses: long>>")


def frequent_shingles(sets: DataFrame) -> np.ndarray:
    """The most used shingles, at most ``FREQUENT_SHINGLES`` of them.  They steer the join's work, not its result."""
    rows = (sets.select(F.explode("repeated").alias("r")).groupBy("r.code").agg(F.sum("r.uses").alias("uses"))
            .where(F.col("uses") >= FREQUENT_USES).orderBy(F.desc("uses"), "code").limit(FREQUENT_SHINGLES).select("code").toArrow())
    return np.sort(rows.column("code").combine_chunks().to_numpy().view(np.uint64))


def sketch_blocks(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(block, set, others)``: a block key, one set that has it, and the further sets of the same task slice.

    Gathering a slice's sets first keeps a block that very many sets share to one row per slice.
    """
    left_out = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = {int(set_code(s)[0]): s for s in shingle_sets(part.column("text")) if len(s)}
                if not sets:
                    continue
                keys = [block_keys(s, left_out.value) for s in sets.values()]
                owners = np.repeat(np.array(list(sets), np.uint64), [len(k) for k in keys]).view(np.int64)
                keys = np.concatenate(keys).view(np.int64)
                order = np.lexsort((owners, keys))
                keys, owners = keys[order], owners[order]
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                extra = np.ones(len(keys), bool)
                extra[first] = False
                ends = np.concatenate([[0], np.cumsum(np.diff(np.append(first, len(keys))) - 1)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first]), pa.array(owners[first]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(owners[extra]))],
                    names=["block", "set", "others"])

    return docs.select("text").mapInArrow(run, "block long, set long, others array<long>")


def shared_blocks(blocks: DataFrame) -> DataFrame:
    """``(block, set)`` of blocks with several sets, one block for all those that the same sets share.

    Near-equal sets agree in most of their blocks.  Blocks are renamed by a code of their members, so such
    repeats fall together; should two codes collide, the joined block only offers more pairs to the checks.
    """
    by_block = Window.partitionBy("block")
    code = F.xxhash64("set")
    members = blocks.repartition("block").select("block", F.explode(F.concat(F.array("set"), "others")).alias("set"))
    ends = members.select("set", F.min("set").over(by_block).alias("low"), F.max("set").over(by_block).alias("high"),
                          F.bit_xor(code).over(by_block).alias("odd"),
                          F.sum(F.shiftright(code, 32).cast("double")).over(by_block).alias("total"))
    return ends.where("low < high").select(F.xxhash64("low", "high", "odd", "total").alias("block"), "set").distinct()


def folded_sketch(codes: np.ndarray, words: int) -> np.ndarray:
    """The parity sketch folded to ``words`` 64-bit words, a power of two.  Halves XOR to the next shorter sketch."""
    bits = 64 * words
    return np.packbits(np.bincount(codes & (bits - 1), minlength=bits) & 1).view(np.int64)


def shingle_table(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set, shingles, folded, wide)`` for the sets of ``wanted (doc_id, set)``, from one document each.

    ``folded`` is the parity sketch folded to ``FOLDED_WORDS`` 64-bit words, ``wide`` one with at least a bit per
    shingle.  Where one id has several texts, each set takes its own text's shingles.  Sets that only rows without an id have are found by their code.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [(int(set_code(s).view(np.int64)[0]), s.view(np.int64)) for s in shingle_sets(part.column("text"))]
                kept = [(code, s) for (code, s), asked in zip(sets, part.column("set").to_pylist(), strict=True) if asked in (None, code)]
                codes, sets = [code for code, _ in kept], [s for _, s in kept]
                folded = [folded_sketch(s, FOLDED_WORDS) for s in sets]
                wide = [folded_sketch(s, max(FOLDED_WORDS, 1 << (len(s) - 1).bit_length() >> 6)) for s in sets]
                lists = [pa.array(column, pa.list_(pa.int64())) for column in (sets, folded, wide)]
                yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), *lists], names=["set", "shingles", "folded", "wide"])

    schema = "set long, shingles array<long>, folded array<long>, wide array<long>"
    found = docs.select("doc_id", "text").join(small_side(wanted), "doc_id").select("set", "text").mapInArrow(run, schema)
    nameless = wanted.where("doc_id is null").select("set")
    if nameless.isEmpty():
        return found
    others = docs.where("doc_id is null").select(F.lit(None).cast("long").alias("set"), "text").mapInArrow(run, schema)
    return found.union(others.join(small_side(nameless), "set", "left_semi").dropDuplicates(["set"]).select(found.columns))


def folded_sketches(shingles: DataFrame) -> DataFrame:
    """``(set, size, word0, ...)``: what a first look at a pair needs."""
    return shingles.select("set", F.size("shingles").alias("size"), *[F.get("folded", F.lit(i)).alias(f"word{i}") for i in range(FOLDED_WORDS)])


def may_link(left: str, right: str) -> Column:
    """False only where the sizes or the folded sketches' Hamming distance rule a link out."""
    distance = sum(F.bit_count(F.col(f"{left}.word{i}").bitwiseXOR(F.col(f"{right}.word{i}"))) for i in range(FOLDED_WORDS))
    low, high = F.col(f"{left}.size"), F.col(f"{right}.size")
    return (5 * low >= 4 * high) & (5 * high >= 4 * low) & (9 * distance <= low + high)


def close_pairs(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets that their wide sketches' Hamming distance does not rule out."""
    half = lambda c: F.zip_with(F.slice(c, F.lit(1), F.shiftright(F.size(c), 1)), F.slice(c, F.shiftright(F.size(c), 1) + 1, F.shiftright(F.size(c), 1)), lambda x, y: x.bitwiseXOR(y))
    fitted = lambda own, other: F.when(F.size(own) > F.size(other), half(own)).otherwise(F.col(own))
    bits = F.zip_with(fitted("left", "right"), fitted("right", "left"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    side = lambda name, wide: shingles.select(F.col("set").alias(name), F.col("wide").alias(wide), F.size("shingles").alias(f"{wide}_size"))
    return (pairs.join(side("b", "right"), "b").join(side("a", "left"), "a")
            .where(9 * F.aggregate(bits, F.lit(0), lambda total, n: total + n) <= F.col("left_size") + F.col("right_size")).select("a", "b"))


def similar_pairs(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose similarity is 0.8 or more, checked on the shingles."""
    pairs = close_pairs(pairs, shingles)
    joined = (pairs.join(shingles.select(F.col("set").alias("b"), F.col("shingles").alias("right")), "b")
              .join(shingles.select(F.col("set").alias("a"), F.col("shingles").alias("left")), "a"))
    both = F.size(F.array_intersect("left", "right"))
    return joined.where(100 * both >= 80 * (F.size("left") + F.size("right") - both)).select("a", "b")


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct sets that join all similar sets into components."""
    shared = shared_blocks(sketch_blocks(docs, frequent_shingles(sets))).checkpoint()
    wanted = (sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
              .join(shared.select("set").distinct(), "set").checkpoint())
    shingles = shingle_table(docs, wanted).checkpoint()

    ranked = [F.struct(F.xxhash64("set", F.lit(i)), "set") for i in range(LEADERS)]
    leaders = shared.groupBy("block").agg(F.array_distinct(F.array(*[F.min(r)["set"] for r in ranked])).alias("leaders"))
    sketches = folded_sketches(shingles)
    tried = ordered_pairs(shared.join(leaders, "block").select("set", F.explode("leaders").alias("other")))
    tried = (tried.join(sketches.alias("l"), F.col("a") == F.col("l.set")).join(sketches.alias("r"), F.col("b") == F.col("r.set"))
             .where(may_link("l", "r")).select("a", "b"))
    stars = similar_pairs(tried, shingles).checkpoint()

    named = (shared.join(connected_components(stars).withColumnRenamed("node", "set"), "set", "left")
             .select("block", "set", F.coalesce("component", "set").alias("component")))
    mixed = named.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    before = Window.partitionBy("set").orderBy("block").rowsBetween(-EARLIER_BLOCKS, -1)
    rest = (named.join(mixed, "block").drop("low", "high").withColumn("earlier", F.collect_list("block").over(before))
            .join(sketches, "set").checkpoint())
    left, right = rest.alias("l"), rest.alias("r")
    apart = (F.col("l.block") == F.col("r.block")) & (F.col("l.component") < F.col("r.component"))
    fresh = ~F.arrays_overlap("l.earlier", "r.earlier")
    pairs = ordered_pairs(left.join(right, apart & may_link("l", "r") & fresh).select(F.col("l.set").alias("set"), F.col("r.set").alias("other")))
    return stars.union(similar_pairs(pairs, shingles))


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` with ``a < b``."""
    return pairs.where("set <> other").select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()


def jaccard_components(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text of fewer than five
    words is one shingle.  ``component_id`` is the least doc_id reachable by links, the document's own included.
    A null, empty or blank text has no shingles and links with nothing.  Repeated rows give repeated results;
    a null doc_id is linked as any other and never names a component unless it is alone there.
    """
    checkpoint_dir(docs.sparkSession)
    sets = document_sets(docs).checkpoint()
    components = connected_components(set_links(docs, sets))
    named = sets.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    heads = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(heads, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def jaccard_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-equal documents over the whole ``documents`` table."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))
