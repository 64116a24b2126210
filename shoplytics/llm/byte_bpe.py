"""Byte-level BPE encoding and decoding with a rank queue.

Merge candidates wait in one bucket per merge rank. A hierarchy of bitmaps
marks the buckets that hold anything, so find-first-set at each level gives
the next rank in a few steps however long the text is. Buckets hold positions
in a linked list of symbols; a position whose pair has changed since it was
queued is stale and skipped. Many pre-tokens share one queue, as merges never
cross their borders, and a pre-token of n bytes takes about n log n steps.

Nulls count as empty texts, which encode to no ids. Repeated rows are encoded
each on its own. Null ids decode to null.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import ddl, map_batches, read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD = 64
NEVER = 0xFFFFFFFF
SPACE, LETTER, NUMBER, OTHER = range(4)
# What the pattern splits off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class RankQueue:
    """Positions by merge rank; ``pop`` returns the lowest rank and its positions."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = -(-ranks // WORD)
            self.levels.append([0] * max(1, ranks))

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Queue each position at its rank; rank 0xFFFFFFFF marks a pair that never merges."""
        positions, ranks = positions[ranks != NEVER], ranks[ranks != NEVER]
        if not len(ranks):
            return
        order = np.argsort(ranks.astype(np.uint16) if ranks.max() < 1 << 16 else ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for start, end, rank in zip(cuts, [*cuts[1:], len(ranks)], ranks[cuts].tolist()):
            bucket = self.buckets.setdefault(rank, [])
            if not bucket:
                self.mark(rank)
            bucket.append(positions[start:end])

    def mark(self, index: int) -> None:
        for bits in self.levels:
            index, bit = divmod(index, WORD)
            filled = bits[index]
            bits[index] = filled | 1 << bit
            if filled:
                break

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for bits in reversed(self.levels):
            word = bits[rank]
            rank = rank * WORD + (word & -word).bit_length() - 1
        index = rank
        for bits in self.levels:
            index, bit = divmod(index, WORD)
            bits[index] ^= 1 << bit
            if bits[index]:
                break
        bucket = self.buckets.pop(rank)
        return rank, np.sort(np.concatenate(bucket)) if len(bucket) > 1 else bucket[0]


class PreTokenizer:
    """Where the split pattern starts a new pre-token, found for all characters at once."""

    def __init__(self):
        characters = "".join(map(chr, range(0xD800))) + "?" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
        self.kinds = np.full(0x110000, OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, characters):
                self.kinds[run.start() : run.end()] = kind

    def starts(self, codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """True at each character of ``codes`` that begins a pre-token; ``text_starts`` marks first characters of texts."""
        kind = self.kinds[codes]
        before = np.concatenate([[SPACE], kind[:-1]]).astype(np.uint8)
        after = np.concatenate([kind[1:], [SPACE]]).astype(np.uint8)
        after[:-1][text_starts[1:]] = SPACE
        blank_before = np.concatenate([[False], codes[:-1] == ord(" ")])
        # A blank joins the word after it; of other white space the last character stands alone before a word.
        word = np.where(before == SPACE, ~blank_before, kind != before)
        starts = np.where(kind == SPACE, (before != SPACE) | (after != SPACE), word) | text_starts
        quotes = np.flatnonzero((codes == ord("'")) & (after == LETTER) & starts)
        padded = np.concatenate([codes, [0, 0]])
        for ending in ENDINGS:
            found = quotes
            for offset, letter in enumerate(ending, 1):
                found = found[padded[found + offset] == ord(letter)]
                found = found[~text_starts[found + offset]]
            starts[found + 1] = False
            rest = found + 1 + len(ending)
            starts[rest[rest < len(starts)]] = True
        return starts


class BytePairEncoder:
    """Encodes texts by a vocabulary of byte strings and their merge ranks.

    Its merges must be able to make each of its tokens, as those of a trained vocabulary are.
    """

    def __init__(self, ranks: dict[bytes, int]):
        absent = [b for b in range(256) if bytes([b]) not in ranks]
        if absent:
            raise ValueError(f"the vocabulary lacks the bytes {absent}")
        self.size = max(ranks.values()) + 1
        self.pre_tokenizer = PreTokenizer()
        self.byte_ranks = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.by_left = self.index(left, right, merged)
        self.by_right = self.index(right, left, merged)
        self.doubled = set(merged[left == right].tolist())
        # Merging these can open a pair of lower rank, which then comes before the rest of their bucket.
        self.reopening = {*left[left > merged].tolist(), *right[right > merged].tolist()}
        self.byte_pairs = np.full(1 << 16, NEVER, np.uint32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank

    def index(self, fixed: np.ndarray, other: np.ndarray, merged: np.ndarray) -> tuple[np.ndarray, ...]:
        order = np.lexsort((other, fixed))
        borders = np.searchsorted(fixed[order], np.arange(self.size + 1))
        return borders, other[order].astype(np.uint32), merged[order].astype(np.uint32)

    @staticmethod
    def ranks_with(index: tuple[np.ndarray, ...], fixed: int, others: np.ndarray) -> np.ndarray:
        """Merge ranks of one token with many neighbours."""
        borders, tokens, merged = index
        start, end = borders[fixed], borders[fixed + 1]
        if start == end:
            return np.full(len(others), NEVER, np.uint32)
        at = np.minimum(np.searchsorted(tokens[start:end], others), end - start - 1) + start
        return np.where(tokens[at] == others, merged[at], NEVER)

    def merge(self, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids and where each token starts. Pre-tokens begin at ``starts`` and merge each on its own."""
        codes = np.frombuffer(text, np.uint8)
        symbols = self.byte_ranks[codes]
        if len(text) < 2:
            return symbols, np.arange(len(text))
        count = len(text)
        after = np.arange(1, count + 1, dtype=np.int32)
        before = np.arange(-1, count - 1, dtype=np.int32)
        after[np.append(starts[1:] - 1, count - 1)] = -1
        before[starts] = -1
        pair = self.byte_pairs[np.append(codes[:-1].astype(np.uint16) << 8 | codes[1:], 0)]
        pair[after < 0] = NEVER
        queue = RankQueue(self.size)
        queue.push(np.arange(count, dtype=np.int32), pair)
        while queue.buckets:
            rank, left = queue.pop()
            left = left[pair[left] == rank]
            if rank in self.doubled and len(left) > 1:
                left = every_second(left, after)
            if rank in self.reopening and len(left) > 1:
                left = self.in_order(queue, rank, left, symbols, before, after, starts)
            if not len(left):
                continue
            right = after[left]
            following = after[right]
            symbols[left] = rank
            symbols[right] = pair[left] = pair[right] = NEVER
            after[left] = following
            inner = following >= 0
            before[following[inner]] = left[inner]
            previous = before[left]
            # A merged token before this one already looks ahead to it.
            previous = previous[previous >= 0]
            previous = previous[symbols[previous] != rank]
            left = left[inner]
            pair[left] = self.ranks_with(self.by_left, rank, symbols[following[inner]])
            pair[previous] = self.ranks_with(self.by_right, rank, symbols[previous])
            queue.push(left, pair[left])
            queue.push(previous, pair[previous])
        token_starts = np.flatnonzero(symbols != NEVER)
        return symbols[token_starts], token_starts

    def in_order(self, queue, rank, left, symbols, before, after, starts) -> np.ndarray:
        """The positions that may merge now; if one opens a lower rank, only the first of each pre-token."""
        following, previous = after[after[left]], before[left]
        opened = [
            self.ranks_with(self.by_left, rank, symbols[following[following >= 0]]),
            self.ranks_with(self.by_right, rank, symbols[previous[previous >= 0]]),
            self.ranks_with(self.by_left, rank, np.array([rank], np.uint32)),
        ]
        if min(ranks.min(initial=NEVER) for ranks in opened) > rank:
            return left
        piece = np.searchsorted(starts, left, "right")
        first = np.append(True, piece[1:] != piece[:-1])
        queue.push(left[~first], np.full(len(left) - first.sum(), rank, np.uint32))
        return left[first]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        text = "".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = np.cumsum([0, *map(len, texts)])
        text_starts = np.zeros(len(codes) + 1, bool)
        text_starts[lengths] = True
        starts = self.pre_tokenizer.starts(codes, text_starts[:-1]) if text else np.zeros(0, bool)
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        offsets = np.concatenate([[0], np.cumsum(widths)])
        ids, token_starts = self.merge(text.encode(), offsets[:-1][starts])
        return np.split(ids, np.searchsorted(token_starts, offsets[lengths[1:-1]]))


def every_second(left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Drop positions whose left symbol the merge before them takes, as in runs of one letter."""
    chained = np.append(False, after[left[:-1]] == left[1:])
    place = np.arange(len(left))
    return left[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a file of lines ``base64-token rank``."""
    filesystem, local = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    with filesystem.open_input_stream(local) as stream:
        lines = stream.read().split(b"\n")
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """One encoder for each vocabulary and worker process."""
    return BytePairEncoder(load_ranks(path))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, rank_file: str | None = None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``token_ids`` array<int>, the ids of each document's whole ``text``."""
    path = rank_file or default_rank_file()

    def batch(rows: pa.RecordBatch) -> dict:
        encoded = encoder(path).encode([text or "" for text in rows.column("text").to_pylist()])
        ends = np.cumsum([0, *map(len, encoded)])
        values = pa.array(np.concatenate(encoded).view(np.int32))
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return {name: rows.column(name) for name in keep} | {"token_ids": ids}

    return map_batches(docs.select(*{*keep, "text"}), batch, f"{ddl(docs.select(*keep))}, token_ids array<int>")


def decode(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for."""
    path = rank_file or default_rank_file()

    def batch(rows: pa.RecordBatch) -> dict:
        ids = rows.column("token_ids")
        ranks = load_ranks(path)
        vocabulary: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            vocabulary[rank] = token
        pieces = pa.array(vocabulary, pa.binary()).take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, pieces), b"")
        decoded = pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.binary()))
        return dict(zip(rows.schema.names, rows.columns)) | {"decoded": decoded}

    return map_batches(tokens, batch, f"{ddl(tokens)}, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and of the bytes they decode to."""
    tokens = decode(encode(read_table(spark, folder, "documents")))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
