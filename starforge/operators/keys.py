"""Surrogate keys and one-row-per-key selection.

``dense_ids`` numbers rows 1..N without gaps and without funnelling the table
through one partition.  Identical rows are first counted with a map-side partial
aggregate, so a group of copies, however large, travels as one row per map task.
The distinct rows go to one of 65,536 buckets given by the first 16 bits of an MD5
of their ordered columns, get a running total of multiplicities within their
bucket, and are shifted by the total of the buckets before them; each row then
expands back into its copies with consecutive ids.  The ids equal the row number
in (bucket, order) order, which any SQL engine with MD5 can reproduce, and the
offset table never exceeds 65,536 rows.  A group of more than ``PIECE_ROWS``
copies is cut into pieces placed in buckets of their own, so no task numbers
or emits more than that many copies of one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.util import order_columns

_BUCKET = "__bucket"
_COPIES = "__copies"
# Separator between the column texts hashed into a bucket (the ASCII unit separator).
BUCKET_SEPARATOR = "\u001f"
# Hex digits of the MD5 used as the bucket: 4 digits give 65,536 buckets.
BUCKET_HEX_DIGITS = 4
# Largest number of copies of one row numbered and emitted by one task.
PIECE_ROWS = 1_000_000
# Room for piece numbers inside the bucket value: bucket * 2**20 + piece.
PIECE_BITS = 20
# Bucket value standing for a null bucket; it sorts before every real bucket.
NULL_BUCKET = -(2 ** 62)


def _as_text(df: DataFrame, name: str) -> Column:
    """Column text for hashing: timestamps as epoch milliseconds, everything else cast."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(F.col(name)).cast("string")
    return F.col(name).cast("string")


def content_bucket(df: DataFrame, columns: Sequence[str]) -> Column:
    """The first 16 bits of the MD5 of the columns' texts joined by the unit separator
    (null parts are skipped), as an int in 0..65535."""
    text = F.concat_ws(BUCKET_SEPARATOR, *[_as_text(df, c) for c in columns])
    return F.conv(F.substring(F.md5(text), 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")


def dense_ids(df: DataFrame, id_col: str, order: Sequence[str] | None = None, start: int = 1,
              bucket: Column | None = None, id_type: str = "bigint", distinct: bool = False,
              piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start .. start + N - 1`` densely.

    ``order`` (column names, ascending, nulls first) orders rows inside a bucket and
    defaults to every column; identical rows receive consecutive ids.  ``bucket``
    overrides the MD5 bucket with any integer expression of the row below 2**42
    (for instance one that follows ``order``, to make ids follow ``order`` globally).  With
    ``distinct`` identical rows are kept once.

    Shuffles: one for the copy count (after map-side partial counting), one by
    bucket for the numbering.  Bucket sizes are summed before the second, so each
    task sends one row per bucket for them, and the offset table is joined without
    a hint, so adaptive execution broadcasts it when its measured size is small.
    """
    cols = df.columns
    order = list(order if order is not None else cols)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    if distinct:
        counted = counted.withColumn(_COPIES, F.lit(1).cast("bigint"))
    base = content_bucket(counted, order) if bucket is None else bucket
    pieces = (counted
              .withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.floor((F.col(_COPIES) - 1) / piece_rows).cast("bigint"))))
              .withColumn(_COPIES, F.least(F.col(_COPIES) - F.col("__piece") * piece_rows, F.lit(piece_rows)))
              .withColumn(_BUCKET, F.coalesce(base.cast("bigint") * (2 ** PIECE_BITS) + F.col("__piece"),
                                              F.lit(NULL_BUCKET) + F.col("__piece")))
              .drop("__piece"))
    sizes = pieces.groupBy(_BUCKET).agg(F.sum(_COPIES).alias("__size"))
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(F.sum("__size").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    within = (Window.partitionBy(_BUCKET).orderBy(*[c.asc_nulls_first() for c in order_columns(order)])
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.repartition(F.col(_BUCKET)).withColumn("__before", F.coalesce(F.sum(_COPIES).over(within), F.lit(0)))
    first = F.col("__offset") + F.col("__before") + F.lit(start)
    numbered = ranked.join(offsets, _BUCKET).withColumn(
        id_col, F.explode(F.sequence(first, first + F.col(_COPIES) - 1)))
    return numbered.select(F.col(id_col).cast(id_type).alias(id_col), *cols)


def continue_ids(target: DataFrame, batch: DataFrame, id_col: str, order: Sequence | None = None,
                 bucket: Column | None = None, id_type: str = "bigint") -> DataFrame:
    """Number a batch after the greatest id already in ``target`` (0 when empty).

    The greatest id is one aggregate value; it is read once and passed on as a
    literal offset.
    """
    top = target.agg(F.max(id_col)).first()[0] or 0
    return dense_ids(batch, id_col, order, start=int(top) + 1, bucket=bucket, id_type=id_type)


def dedupe_by_key(df: DataFrame, key: Sequence[str], order: Sequence, keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) in ``order``.

    Implemented as a min_by/max_by aggregate, so hot keys are combined map-side
    instead of being sorted in one window partition.
    """
    others = [c for c in df.columns if c not in key]
    ordering = F.struct(*order_columns(order))
    payload = F.struct(*[F.col(c) for c in others])
    pick = F.min_by if keep == "first" else F.max_by
    if not others:
        return df.select(*key).distinct()
    chosen = df.groupBy(*key).agg(pick(payload, ordering).alias("__row"))
    return chosen.select(*key, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str], order: str, where: Column | None = None) -> DataFrame:
    """Rows whose ``order`` equals the greatest value of their key; ties all survive.

    Null keys and null orders never qualify.  ``where`` is applied after the
    latest value has been found, as in a correlated ``= (SELECT max ...)`` that
    filters only the outer rows.  The greatest value per key is a partial
    aggregate, and the join back is on (key, order), so one hot key does not
    land in a single task.
    """
    valid = df.where(F.col(order).isNotNull())
    for k in key:
        valid = valid.where(F.col(k).isNotNull())
    latest = valid.groupBy(*key).agg(F.max(order).alias("__latest"))
    candidates = valid if where is None else valid.where(where)
    return (candidates.join(latest.withColumnRenamed("__latest", order), [*key, order], "left_semi"))


def running_totals(df: DataFrame, partition: Sequence[str], order: str, values: dict[str, str],
                   chunk_rows: int = 100_000, inclusive: bool = True) -> DataFrame:
    """Add running totals of numeric columns along an integer ``order`` within ``partition``.

    ``values`` maps an output name to the column summed.  Rows are cut into chunks of
    ``chunk_rows`` consecutive ``order`` values: each chunk is summed (a partial
    aggregate), the small table of chunk totals gets its own running total, and a
    window inside each chunk adds the rest.  No window ever holds more than one
    chunk, however long a partition is.  ``inclusive`` counts the current row.
    """
    chunk = F.floor(F.col(order) / chunk_rows).cast("bigint")
    staged = df.withColumn("__chunk", chunk)
    per_chunk = staged.groupBy(*partition, "__chunk").agg(*[F.sum(src).alias(f"__c_{out}")
                                                           for out, src in values.items()])
    before_chunk = Window.partitionBy(*partition).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*partition, "__chunk", *[
        F.coalesce(F.sum(f"__c_{out}").over(before_chunk), F.lit(0)).alias(f"__o_{out}") for out in values])
    end = 0 if inclusive else -1
    inside = (Window.partitionBy(*partition, "__chunk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, end))
    summed = staged.select("*", *[F.coalesce(F.sum(src).over(inside), F.lit(0)).alias(f"__w_{out}")
                                  for out, src in values.items()])
    joined = summed.join(offsets, [*partition, "__chunk"])
    return joined.select(*df.columns, *[(F.col(f"__o_{out}") + F.col(f"__w_{out}")).alias(out) for out in values])
