"""Byte-level BPE: texts to token ids by merge ranks, and ids back to bytes.

A text is split by a pattern, and each piece is encoded separately, without special
tokens.  A minimal perfect hash over the vocabulary resolves pieces that are whole
tokens; the others are merged from linked bytes, always the leftmost pair of lowest
rank next, which a heap delivers.

Defined cases: a null text is read as empty and has no tokens; every text comes back
unchanged from its ids; other columns stay as they are.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.llm.tokens import BYTE_CODES, SpanHashes, Texts, mixed, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a Python worker remembers before it starts anew.
REMEMBERED_PIECES = 600_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        ranked = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)]
    return [token for _, token in sorted(ranked)]


class PerfectHash:
    """Minimal perfect hash: every key has a slot of its own, and no slot is free.

    Keys are dealt into small buckets.  From the largest bucket on, each one gets the
    first seed that sends its keys to free slots; buckets of one key take the slots
    left over directly.
    """

    def __init__(self, hashes: np.ndarray):
        self.n = len(hashes)
        self.buckets = max(1, self.n // 4)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        self.seeds = np.zeros(self.buckets, np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(starts)
        taken = np.zeros(self.n, bool)
        for b in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            keys = hashes[order[starts[b] : starts[b + 1]]]
            seed = 1
            while True:
                slots = self._slots(keys[None, :], np.arange(seed, seed + 64)[:, None])
                free = ~taken[slots].any(axis=1)
                ranked = np.sort(slots, axis=1)
                free &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
                if free.any():
                    at = int(np.argmax(free))
                    self.seeds[b] = seed + at
                    taken[slots[at]] = True
                    break
                seed += 64
        alone = np.flatnonzero(sizes == 1)
        self.seeds[alone] = -1 - np.flatnonzero(~taken)

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mixed(hashes + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash; a hash that is no key gets some slot too."""
        seeds = self.seeds[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._slots(hashes, np.maximum(seeds, 0)))


def piece_hashes(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(p) for p in pieces])
    codes = BYTE_CODES[np.frombuffer(b"".join(pieces), np.uint8)]
    return SpanHashes(codes).spans(np.concatenate([[0], ends[:-1]]), ends)


def character_kinds() -> np.ndarray:
    """Kind of every code point: 0 space, 1 letter, 2 number, 3 any other."""
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, 3, np.uint8)
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, text):
            at = np.arange(*run.span())
            kinds[at + 0x800 * (at >= 0xD800)] = kind
    return kinds


def piece_ends(characters: np.ndarray, kinds: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where the pieces of SPLIT_PATTERN end, for texts laid end to end.

    A piece is a run of one kind with at most one plain space before it.  Of several
    spaces before a run, the last one stands apart from the others.  An apostrophe
    alone between a piece and s, t, re, ve, m, ll or d takes those letters.
    """
    n = len(characters)
    kind = kinds[characters]
    cut = np.zeros(n + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[text_ends] = True
    cut[0] = True
    last = np.zeros(n + 1, bool)
    last[text_ends] = True
    after_space = np.flatnonzero((kind == 0) & cut[1:] & ~last[1:])
    cut[after_space] = True
    joins = after_space[characters[after_space] == 32]
    cut[joins + 1] = False
    quote = np.flatnonzero((characters == 39) & cut[:-1] & cut[1:] & ~last[1:])
    if len(quote):
        padded = np.concatenate([characters, np.zeros(2, characters.dtype)])
        first, second = padded[quote + 1], padded[quote + 2]
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = ((second == ord("e")) & np.isin(first, [ord("r"), ord("v")])) | ((first == ord("l")) & (second == ord("l")))
        two &= ~last[np.minimum(quote + 2, n)]
        taken = one | two
        cut[quote[taken] + 1] = False
        cut[(quote + 2 + two)[taken]] = True
    return np.flatnonzero(cut[1:]) + 1


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as its tokens by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.hashes = piece_hashes(tokens)
        self.whole = PerfectHash(self.hashes)
        self.rank_at = np.zeros(len(tokens), np.int64)
        self.rank_at[self.whole.slots(self.hashes)] = np.arange(len(tokens))
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.kinds = character_kinds()
        self._prepare()

    def _prepare(self) -> None:
        self.ranks = {t: i for i, t in enumerate(self.tokens)}
        self.known: dict[int, bytes] = {}

    def __reduce__(self):
        return _shared_encoder, ({k: v for k, v in self.__dict__.items() if k not in ("ranks", "known")},)

    def merged(self, piece: bytes) -> list[int]:
        """Token ids of a piece that is no token itself.

        ``stop`` links each token's first byte to the next token, ``before`` to the
        one before it; heap entries hold a pair's rank, start and end.
        """
        rank_of, push, pop = self.ranks.get, heapq.heappush, heapq.heappop
        n = len(piece)
        width = n.bit_length()
        low = (1 << width) - 1
        stop = list(range(1, n + 2))
        before = list(range(-1, n))
        heap = []
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                heap.append(((rank << width | i) << width) | i + 2)
        heapq.heapify(heap)
        while heap:
            entry = pop(heap)
            end = entry & low
            i = entry >> width & low
            middle = stop[i]
            if not middle or middle == n or stop[middle] != end:
                continue
            stop[i] = end
            stop[middle] = 0
            if end < n:
                before[end] = i
                after = stop[end]
                rank = rank_of(piece[i:after])
                if rank is not None:
                    push(heap, ((rank << width | i) << width) | after)
            if i:
                left = before[i]
                rank = rank_of(piece[left:end])
                if rank is not None:
                    push(heap, ((rank << width | left) << width) | end)
        ids, i = [], 0
        while i < n:
            end = stop[i]
            ids.append(rank_of(piece[i:end]))
            i = end
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin and end."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = first_bytes[piece_ends(characters, self.kinds, np.searchsorted(first_bytes, offsets))]
        starts = np.concatenate([[0], ends[:-1]])
        hashes = SpanHashes(BYTE_CODES[data]).spans(starts, ends)
        rank = self.rank_at[self.whole.slots(hashes)]
        missed = np.flatnonzero((self.hashes[rank] != hashes) | (self.sizes[rank] != ends - starts))
        distinct, example, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        known, raw, found = self.known, data.tobytes(), []
        at = missed[example]
        for h, a, b in zip(distinct.tolist(), starts[at].tolist(), ends[at].tolist()):
            ids = known.get(h)
            if ids is None:
                ids = known[h] = np.array(self.merged(raw[a:b]), np.int32).tobytes()
            found.append(ids)
        merged = np.frombuffer(b"".join(found), np.int32)
        lengths = np.array([len(x) // 4 for x in found], np.int64)
        sizes = np.ones(len(ends), np.int64)
        sizes[missed] = lengths[which]
        stops = np.cumsum(sizes)
        out = np.empty(stops[-1], np.int32)
        out[stops - sizes] = rank
        into, begin = sizes[missed], (np.cumsum(lengths) - lengths)[which]
        step = np.arange(into.sum()) - np.repeat(np.cumsum(into) - into, into)
        out[np.repeat((stops - sizes)[missed], into) + step] = merged[np.repeat(begin, into) + step]
        return out, np.concatenate([[0], stops])[np.searchsorted(ends, offsets, "right")]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of token ids."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


_ENCODERS: dict[bytes, ByteBpe] = {}


def _shared_encoder(state: dict) -> ByteBpe:
    """One encoder per vocabulary and process, so that tasks share the pieces it knows."""
    key = state["hashes"].tobytes()
    if key not in _ENCODERS:
        encoder = ByteBpe.__new__(ByteBpe)
        encoder.__dict__.update(state)
        encoder._prepare()
        _ENCODERS[key] = encoder
    return _ENCODERS[key]


def encoder_from(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> ByteBpe:
    """The encoder for a rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return ByteBpe(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encode_texts(docs: DataFrame, encoder: ByteBpe, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array."""
    schema = T.StructType([f for f in docs.schema if f.name != ids_col] + [T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    docs = docs.select([F.col(f"`{f.name}`") for f in schema[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(text_col)):
                ids, bounds = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                kept = batch.slice(texts.first, texts.last - texts.first).columns
                yield pa.RecordBatch.from_arrays([*kept, lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, encoder: ByteBpe, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each array of token ids stands for (null: empty)."""
    schema = T.StructType([f for f in rows.schema if f.name != bytes_col] + [T.StructField(bytes_col, T.BinaryType())])
    rows = rows.select([F.col(f"`{f.name}`") for f in schema[:-1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [
                    encoder.decode(x.values.to_numpy()).tobytes() if x.is_valid else b"" for x in part.column(ids_col)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)
