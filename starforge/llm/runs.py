"""Find stretches of text that repeat a group of words over and over.

Each slice of texts is compressed by repeated pair replacement (Re-Pair): a round replaces the pairs of neighbouring
symbols that are more frequent than the pairs beside them by new symbols, until one symbol per text is left.  A
periodic stretch lies across the boundary of the smallest symbol that holds it.  Every distinct symbol is therefore
searched once for stretches across its boundary, and what is found is copied to all places where the symbol stands.
Stretches of one period that overlap by a period belong together and are merged to maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import Words, mix, powers, slices

LEAST_REPEATS = 4
LEAST_WORDS = 6
TRIED_AT_ONCE = 1 << 20
_STEP = 0x9E3779B97F4A7C15


class Sequence:
    """Word codes with constant-time comparison of any two stretches."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.shift = codes, powers(_STEP, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes) * self.shift[:-1], out=self.sums[1:])

    def repeats(self, at: np.ndarray, period: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` equal those ``period`` words later."""
        first = self.sums[at + size] - self.sums[at]
        return first * self.shift[period] == self.sums[at + period + size] - self.sums[at + period]

    def reach(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How far the words after ``at`` (or before it) equal those ``period`` later, ``limit`` at most; by bisection."""
        size = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            longer = size + (1 << bit)
            fits = np.flatnonzero(longer <= limit)
            begin = at[fits] - longer[fits] if back else at[fits]
            fits = fits[self.repeats(begin, period[fits], longer[fits])]
            size[fits] = longer[fits]
        return size

    def crossing(self, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Rows (symbol, start, stop, period) of the periodic stretches across the middle of each symbol's text.

        One side of the middle holds half of such a stretch, so two whole periods meet there.
        """
        tried = (stop - start) // LEAST_REPEATS
        symbol = np.repeat(np.arange(len(tried)), tried)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(tried) - tried, tried) + 1
        low, mid, high = start[symbol], middle[symbol], stop[symbol]
        after = np.flatnonzero(mid + 2 * period <= high)
        after = after[self.codes[mid[after]] == self.codes[mid[after] + period[after]]]
        before = np.flatnonzero(mid - 2 * period >= low)
        before = before[self.codes[mid[before] - 1] == self.codes[mid[before] - 1 - period[before]]]
        chosen = np.concatenate([after, before])
        period, low, high, symbol = period[chosen], low[chosen], high[chosen], symbol[chosen]
        at = np.concatenate([mid[after], mid[before] - period[len(after):]])
        left = self.reach(at, period, at - low, back=True)
        right = self.reach(at, period, high - at - period, back=False)
        found = np.stack([symbol, at - left, at + right + period, period], axis=1)
        size = left + right + period
        return least_periods(found[size >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)])


def least_periods(found: np.ndarray) -> np.ndarray:
    """Of stretches with the same bounds, the one of least period; sorted by bounds.  The last three columns count."""
    found = found[np.lexsort(found[:, :-4:-1].T)]
    same = (found[1:, -3:-1] == found[:-1, -3:-1]).all(1)
    return found[np.concatenate([[True], ~same])] if len(found) else found


def replaced_pairs(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: those more frequent than both neighbours, every other one among equal neighbours."""
    _, which, uses = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.where(inside, uses[which].astype(np.uint64) << np.uint64(32) | pairs >> np.uint64(32), np.uint64(0))
    first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    size = np.diff(np.append(first, len(rank)))
    level = rank[first]
    around = np.concatenate([[0], level, [0]]).astype(np.uint64)
    top = (level > around[:-2]) & (level > around[2:])
    place = np.arange(len(rank)) - np.repeat(first, size)
    return np.flatnonzero(np.repeat(top, size) & (place % 2 == 0))


def periodic_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Maximal periodic stretches as rows (start, stop, period), by start and period; none crosses a text's bounds."""
    sequence, found = Sequence(codes), [np.zeros((0, 3), np.int64)]
    symbols, begin = codes, np.arange(len(codes))
    stop, text = begin + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(symbols):
        inside = text[1:] == text[:-1]
        live = np.append(inside, False) | np.insert(inside, 0, False)
        symbols, begin, stop, text = symbols[live], begin[live], stop[live], text[live]
        if not len(symbols):
            break
        pairs = mix(mix(symbols[:-1]) + symbols[1:] * np.uint64(_STEP))
        chosen = replaced_pairs(pairs, text[1:] == text[:-1])
        _, first, which = np.unique(pairs[chosen], return_index=True, return_inverse=True)
        sample = chosen[first]
        low, middle, high = begin[sample], begin[sample + 1], stop[sample + 1]
        work = np.cumsum((high - low) // LEAST_REPEATS)
        cuts = np.searchsorted(work, np.arange(TRIED_AT_ONCE, work[-1] + TRIED_AT_ONCE, TRIED_AT_ONCE))
        order = np.argsort(which, kind="stable")
        uses = np.bincount(which)
        offset = np.cumsum(uses) - uses
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(low)), strict=True):
            runs = sequence.crossing(low[a:b], middle[a:b], high[a:b])
            symbol = runs[:, 0] + a
            copies = uses[symbol]
            row = np.repeat(np.arange(len(runs)), copies)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            moved = begin[chosen[order[offset[symbol][row] + nth]]] - low[symbol][row]
            found.append(runs[row, 1:] + np.stack([moved, moved, np.zeros_like(moved)], axis=1))
        symbols, stop = symbols.copy(), stop.copy()
        symbols[chosen], stop[chosen] = pairs[chosen], stop[chosen + 1]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, begin, stop, text = symbols[kept], begin[kept], stop[kept], text[kept]
    return maximal_runs(np.concatenate(found))


def maximal_runs(found: np.ndarray) -> np.ndarray:
    """Merge stretches of one period that overlap by a period; of equal stretches keep the least period."""
    if not len(found):
        return found
    found = found[np.lexsort([found[:, 0], found[:, 2]])]
    start, stop, period = found.T
    group = np.cumsum(np.append(0, period[1:] != period[:-1])) * (stop.max() + 1)
    far = np.maximum.accumulate(group + stop)
    fresh = np.flatnonzero(np.append(True, group[1:] + start[1:] > far[:-1] - period[1:]))
    last = np.append(fresh[1:], len(found)) - 1
    merged = least_periods(np.stack([start[fresh], far[last] - group[last], period[fresh]], axis=1))
    return merged[np.lexsort([merged[:, 2], merged[:, 0]])]


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text, more) with ``n_words``, ``runs`` and ``collapsed_text``.

    A run is a stretch of words of least period q (words q apart are equal) and at least ``max(6, 4 * q)`` words that
    cannot be extended.  ``runs`` lists start, length and period in words, by start and period.  ``collapsed_text``
    keeps each run's first q words and all words outside runs, joined by one space.  Words are runs of characters
    other than ASCII white space and compare exactly.  Null, empty and blank texts have no words and no runs;
    repeated rows give repeated results.  Input columns named like a result are replaced.
    """
    docs = docs.drop("n_words", "runs", "collapsed_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                runs = periodic_runs(words.hashes(), words.bounds)
                start, stop, period = runs.T
                edges = (np.bincount(start + period, minlength=len(words.starts) + 1) - np.bincount(stop, minlength=len(words.starts) + 1))
                first = words.bounds[np.searchsorted(words.bounds, start, side="right") - 1]
                fields = {"start": start - first, "length": stop - start, "period": period}
                listed = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], names=list(fields))
                ends = pa.array(np.searchsorted(start, words.bounds), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(words.counts()), pa.ListArray.from_arrays(ends, listed), pa.array(words.joined(np.cumsum(edges)[:-1] == 0), pa.string())],
                    names=[*part.schema.names, "n_words", "runs", "collapsed_text"])

    return docs.mapInArrow(run, f"{schema}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: its number of runs, the most repeated run and SHA-256 digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of periods, cut) describe the run with the
    greatest length by period; the least start and then period decide ties, and without runs all four are null.
    ``runs_sha256`` covers one line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", F.array_min(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
