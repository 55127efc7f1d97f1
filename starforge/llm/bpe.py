"""Byte-pair encoding with word-end marks, and its decoding, by segment trees over pair ranks.

Every word is one segment tree whose leaves are the merge ranks of its adjacent symbols.  The
root names the leftmost pair of lowest rank; merging it changes at most three leaves, each
repaired along one path.  Many words advance together, one merge per step, in NumPy.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.words import slices
from starforge.sources.tables import read_table

WORD_END = "</w>"
NONE = np.int64(1) << 62
KNOWN_WORDS = 400_000
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:end]`` one after another."""
    sizes = ends - starts
    shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[np.arange(len(shift)) + shift]


class Numbered(dict):
    """Numbers words in the order of their first look-up and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class BytePairs:
    """A vocabulary file with word ends: text to ids and ids to text.

    Text is NFC-normalized and lower-cased, cut by the file's own split pattern, and each piece
    is merged on its own.  The file's special tokens are found in the raw text and keep their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + WORD_END] for s in symbols])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.forget()

    def forget(self) -> None:
        """Drop the words learnt so far.  A worker keeps none between tasks and a bounded number within one."""
        self.index = Numbered()
        self.known = np.zeros(0, np.int32)
        self.known_ends = np.zeros(1, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], NONE)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and each word's number of ids."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = np.array([len(w) for w in words])
        counts = np.zeros(len(words), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            ids = self._merge_block([words[r] for r in rows], sizes[rows], int(width))
            kept = ids >= 0
            counts[rows] = kept.sum(1)
            found.append((np.repeat(rows, kept.sum(1)), ids[kept]))
        order = np.argsort(np.concatenate([f[0] for f in found]), kind="stable")
        return np.concatenate([f[1] for f in found])[order], counts

    def _merge_block(self, words: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
        """Merge words of at most ``width`` bytes; returns ids by position, -1 where merged away."""
        n, each = len(words), np.arange(len(words))
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids = np.where(np.arange(width) < sizes[:, None], self.inner[raw], -1)
        ids[each, sizes - 1] = self.final[raw[each, sizes - 1]]
        after = np.tile(np.arange(1, width + 1), (n, 1)).ravel()
        before = after - 2
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self.rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:-1] = np.where(rank < NONE, rank * width + np.arange(width - 1), NONE)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        tree, ids = tree.ravel(), ids.ravel()
        root = tree[1::2 * width]
        live = np.flatnonzero(root < NONE)
        while len(live):
            row, base = live * width, live * 2 * width
            rank, at = np.divmod(root[live], width)
            gone = after[row + at]
            new_id = self.merged[rank]
            ids[row + at], ids[row + gone] = new_id, -1
            beyond = after[row + gone]
            after[row + at] = beyond
            inside = beyond < width
            before[(row + beyond)[inside]] = at[inside]
            follower = np.where(inside, ids[row + np.minimum(beyond, width - 1)], -1)
            prior = before[row + at]
            held = prior >= 0
            leader = ids[row + np.maximum(prior, 0)]
            places = np.concatenate([at, prior[held]])
            new = self.rank(np.concatenate([new_id, leader[held]]), np.concatenate([follower, new_id[held]]))
            nodes = np.concatenate([places, gone]) + width
            trees = np.concatenate([base, base[held], base])
            tree[trees[:len(new)] + nodes[:len(new)]] = np.where(new < NONE, new * width + places, NONE)
            tree[base + width + gone] = NONE
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                below = trees + 2 * nodes
                tree[trees + nodes] = np.minimum(tree[below], tree[below + 1])
            live = live[root[live] < NONE]
        ids = ids.reshape(n, width)
        return ids

    def cut(self, word: str) -> list[str]:
        """The pieces of one word; letters with at most one closing mark need no pattern."""
        if word.isalpha():
            return [word]
        if word[:-1].isalpha() and word[-1] in ".,":
            return [word[:-1], word[-1]]
        return self.pieces.findall(word)

    def learn(self) -> None:
        """Cut the words looked up for the first time into pieces and merge all pieces together."""
        new, self.index.new = self.index.new, []
        if new:
            pieces = [self.cut(w) for w in new]
            own = list({p for cut in pieces for p in cut})
            ids, counts = self.merge_words([p.encode() for p in own])
            ends = np.cumsum(counts)
            of = dict(zip(own, range(len(own)), strict=True))
            at = np.array([of[p] for cut in pieces for p in cut], np.int64)
            cuts = np.concatenate([[0], np.cumsum([len(cut) for cut in pieces])])
            sizes = np.concatenate([[0], np.cumsum(counts[at])])[cuts]
            self.known = np.concatenate([self.known, gather(ids, ends[at] - counts[at], ends[at]).astype(np.int32)])
            self.known_ends = np.concatenate([self.known_ends, self.known_ends[-1] + sizes[1:]])

    def split(self, text: str) -> list[str]:
        """Words of ordinary text, lower-cased character by character so that a final sigma stays a sigma.

        No piece spans white space.  The four separators U+001C to U+001F are symbols here, not white space.
        """
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.pieces.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null or empty text has none."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        parts = []
        for text in texts:
            if text and self.marks and self.marks.search(text):
                parts.append([self.special[p] if p in self.special else self.look_up(p) for p in self.marks.split(text)])
            else:
                parts.append([self.look_up(text or "")])
        self.learn()
        return [np.concatenate([self._ids(part) for part in text]) for text in parts]

    def look_up(self, text: str) -> np.ndarray:
        words = self.split(text)
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _ids(self, part: np.ndarray | int) -> np.ndarray:
        if isinstance(part, int):
            return np.array([part], np.int32)
        return gather(self.known, self.known_ends[part], self.known_ends[part + 1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own text, one space between tokens."""
        return " ".join(self.names[ids].tolist())


_loaded: dict[int, BytePairs] = {}


def _worker_codec(definition) -> BytePairs:
    """One codec per worker process and vocabulary, kept between tasks."""
    text = definition.value
    key = hash(text)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(text)
    return _loaded[key]


def read_vocabulary(folder: str, name: str = "word_bpe_49k.json") -> str:
    with open(f"{folder.rstrip('/')}/{name}", encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int); null and empty texts get an empty array.

    Whole texts are encoded.  A column already named ``token_ids`` is replaced.
    """
    return _with_arrow_column(docs, text, "token_ids", "array<int>", vocabulary,
                              lambda codec, column: pa.array(codec.encode(column.to_pylist()), pa.list_(pa.int32())))


def decode_ids(tokens: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded`` text; a null id list decodes to empty text."""
    return _with_arrow_column(tokens, ids, "decoded", "string", vocabulary,
                              lambda codec, column: pa.array([codec.decode(np.asarray(i or [], np.int64)) for i in column.to_pylist()], pa.string()))


def _with_arrow_column(frame: DataFrame, source: str, target: str, kind: str, vocabulary: str, make) -> DataFrame:
    definition = frame.sparkSession.sparkContext.broadcast(vocabulary)
    kept = frame.drop(target) if source != target else frame
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, {target} {kind}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                values = make(codec, part.column(source))
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, target])
        codec.forget()

    return kept.mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids as little-endian 32-bit integers, and of the decoded text.

    Encodes and decodes in one pass, so that neither ids nor decoded text leave the task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = codec.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids], pa.string())], schema=schema)
        codec.forget()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the word-end vocabulary of ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    import os
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary)
