"""Keyed merges of a batch into a target table, as pure DataFrame functions.

Plain Parquet has no MERGE, so each merge returns the new table; the caller
writes it as a new version and switches readers (see ``sinks.write_version``).
Every merge needs an explicit arrival order, because Spark rows have none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import dedupe_by_key
from starforge.operators.util import anti_join_null_safe, order_columns


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Insert-or-ignore: keys already in the target keep their row; among batch
    rows with one key, the first in ``order`` wins."""
    cols = target.columns
    first = dedupe_by_key(batch, key, order, "first").select(*cols)
    return target.unionByName(anti_join_null_safe(first, target, key))


def upsert_columns(target: DataFrame, batch: DataFrame, key: Sequence[str], update: Sequence[str],
                   order: Sequence) -> DataFrame:
    """Insert new keys; for existing keys overwrite only the ``update`` columns.

    New keys take their other columns from their first batch row; the ``update``
    columns always come from the last batch row, even when that value is null.
    One aggregate pass over the batch, one full outer join with the target.
    """
    cols = target.columns
    keep = [c for c in cols if c not in key and c not in update]
    ordering = F.struct(*order_columns(order))
    agg = batch.groupBy(*key).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), ordering).alias("__first"),
        F.max_by(F.struct(*[F.col(c) for c in update]), ordering).alias("__last"),
    )
    t = target.withColumn("__in_target", F.lit(True))
    merged = t.join(agg, list(key), "full_outer")
    in_target = F.col("__in_target").isNotNull()
    in_batch = F.col("__last").isNotNull()
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in update:
            out.append(F.when(in_batch, F.col("__last")[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_target, F.col(c)).otherwise(F.col("__first")[c]).alias(c))
    return merged.select(*out)


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Writing an existing key replaces the whole row: the batch's last row per key
    wins over the target, and the target row survives only when the batch lacks the key."""
    cols = target.columns
    last = dedupe_by_key(batch, key, order, "last").select(*cols)
    return anti_join_null_safe(target, last, key).unionByName(last)
