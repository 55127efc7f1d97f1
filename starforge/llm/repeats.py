"""Remove word windows that already start in an earlier document.

Every run of ``window`` words is hashed (Rabin-Karp).  Documents are grouped into slices of
neighbouring ids; a slice sends each of its distinct hashes once, packed, to the bucket of that
hash range, where Spark gathers all slices' hashes and marks those that an earlier slice holds.
The marks return to the slice, which merges repeated windows into maximal spans and drops them.
A passage shared by very many documents costs one entry per slice, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.ranges import range_edges, range_of
from starforge.llm.words import Words, slices, window_hashes
from starforge.sources.tables import read_table

WINDOW = 13
SLICE_BYTES = 4 << 20


def pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as differences in byte planes, whose upper planes compress away."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def bucket_bounds(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's equal share of the hash range begins and ends in ascending hashes."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


class Slice:
    """One slice's documents in id order, with their window hashes."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("doc_id", "ascending")])
        hashes, starts, owners, base, rows = [], [], [], 0, 0
        self.parts: list[tuple[Words, int]] = []
        for batch in self.table.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                at, found = window_hashes(words.hashes(), words.bounds, window)
                hashes.append(found)
                starts.append(at + base)
                owners.append(np.searchsorted(words.bounds, at, side="right") - 1 + rows)
                self.parts.append((words, base))
                base, rows = base + len(words.starts), rows + part.num_rows
        self.size = base
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.starts, owners = join(starts, np.int64), join(owners, np.int64)
        self.unique, first, self.which = np.unique(join(hashes, np.uint64), return_index=True, return_inverse=True)
        # Rows of one id count as one document, so a window repeats only under a greater id.
        ids = self.table.column("doc_id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
        self.repeated = ids[owners] > ids[owners[first]][self.which] if len(owners) else np.zeros(0, bool)

    def removed_words(self, seen: np.ndarray, window: int) -> np.ndarray:
        """Mark the words that any repeated window covers; ``seen`` marks hashes of earlier slices."""
        starts = self.starts[self.repeated | seen[self.which]]
        edges = np.bincount(starts, minlength=self.size + 1) - np.bincount(starts + window, minlength=self.size + 1)[:self.size + 1]
        return np.cumsum(edges[:self.size]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, more) with ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes when a window covering it also starts in a document with a smaller doc_id; windows
    are judged on the input.  ``kept_text`` joins the other words by one space.  Null and empty texts
    have no words; texts shorter than the window lose nothing.  Rows of equal doc_id count as one
    document and keep each other's words; a null doc_id counts as the greatest.  Input columns named
    like a result are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed", "slice")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    edges = range_edges(docs, "doc_id", 1 + size // slice_bytes)
    buckets = max(1, len(edges))
    grouped = docs.withColumn("slice", range_of("doc_id", edges)).repartition("slice")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def send(table: pa.Table) -> pa.Table:
        number = table.column("slice")[0].as_py()
        hashes = Slice(table, window).unique
        bounds = bucket_bounds(hashes, buckets)
        full = np.flatnonzero(np.diff(bounds))
        return pa.table({"bucket": pa.array(full, pa.int32()), "slice": pa.array([number] * len(full), pa.int32()),
                         "hashes": pa.array([pack(hashes[bounds[b]:bounds[b + 1]]) for b in full], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("slice", "ascending")])
        parts = [unpack(p) for p in table.column("hashes").to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        later = np.zeros(len(hashes), bool)
        later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        marks = np.split(later, np.cumsum([len(p) for p in parts])[:-1])
        held = np.array([m.any() for m in marks])
        return table.select(["bucket", "slice"]).filter(pa.array(held)).append_column(
            "seen", pa.array([np.packbits(m).tobytes() for m, h in zip(marks, held, strict=True) if h], pa.binary()))

    def rewrite(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in table.drop(["slice"]).schema}
                            | {"kept_text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        own = Slice(table, window)
        bounds = bucket_bounds(own.unique, buckets)
        seen = np.zeros(len(own.unique), bool)
        for bucket, packed in zip(marks.column("bucket").to_pylist(), marks.column("seen").to_pylist(), strict=True):
            low, high = bounds[bucket], bounds[bucket + 1]
            seen[low:high] = np.unpackbits(np.frombuffer(packed, np.uint8), count=high - low)
        gone = own.removed_words(seen, window)
        texts, counts, removed = [], [], []
        for words, base in own.parts:
            data = words.data.tobytes()
            for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                lost = gone[base + low:base + high]
                cut = int(lost.sum())
                kept = data[words.starts[low]:words.ends[high - 1]].split() if high > low else []
                if cut:
                    kept = [word for word, drop in zip(kept, lost.tolist(), strict=True) if not drop]
                texts.append(b" ".join(kept).decode())
                counts.append(high - low)
                removed.append(cut)
        return own.table.drop(["slice"]).append_column("kept_text", pa.array(texts, pa.string())).append_column(
            "n_words", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    sent = grouped.groupBy("slice").applyInArrow(send, "bucket int, slice int, hashes binary")
    marks = sent.groupBy("bucket").applyInArrow(compare, "bucket int, slice int, seen binary")
    return grouped.groupBy("slice").cogroup(marks.groupBy("slice")).applyInArrow(
        rewrite, f"{schema}, kept_text string, n_words long, n_removed long")


def kept_word_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document's window, and the SHA-256 of the kept text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
