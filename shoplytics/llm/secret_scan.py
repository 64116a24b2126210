"""Finding credentials in text by patterns and by token efficiency.

Three patterns find secrets of known forms: values assigned to names such as
``password`` or ``token``, cloud access keys, and long hexadecimal strings. The
token-efficiency test finds the rest: a tokenizer's vocabulary covers words in
few tokens, while a random string breaks into tokens of one or two characters.
Long unbroken strings with few letters and digits per token are reported, as are
their parts between separators, so that words around a key don't hide it. A string
must look random to two vocabularies, an English and a multilingual one, so that
foreign words, paths and dates stay. Exceptions are
digests and identifiers that are random but not secret: hexadecimal digests of
common lengths, UUIDs, numbers, checksums that name their kind, and embedded data.

A null text counts as empty and has no spans. Repeated rows are scanned each on
its own. Spans count code points; their end is exclusive.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.byte_bpe import SPLIT_PATTERN, load_ranks
from shoplytics.llm.tables import ddl, map_batches, read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGNED_CHARS = 8

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

RANDOM_CHARS = 20
CHARS_PER_TOKEN = 2.0
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % RANDOM_CHARS)
# Strings are taken apart at each of these in turn.
SEPARATORS = "/=_-"
DIGEST_LENGTHS = (32, 40, 48, 56, 64, 96, 128)
KNOWN = re.compile(
    r"[0-9]+|[+/_=-]+"
    r"|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|" + "|".join(r"[0-9a-fA-F]{%d}" % length for length in DIGEST_LENGTHS)
)
CHECKSUM = re.compile(r"(md5|sha(1|256|384|512))-")
# What stands before and after a digest that is no part of a longer string.
DIGEST_START = re.compile(r"(^|[^A-Za-z0-9+_-])(%s)?$" % CHECKSUM.pattern)
DIGEST_END = re.compile(r"(?![A-Za-z0-9+_-])")
CHECKSUM_CHARS = len("sha256-")
DATA_PREFIX = "base64,"


@lru_cache(maxsize=2)
def tokenizers(paths: tuple[str, ...]) -> tuple[tiktoken.Encoding, ...]:
    return tuple(
        tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
        for path in paths
    )


def is_random(value: str, encodings: tuple[tiktoken.Encoding, ...], chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a string takes many tokens for its length in each encoding and is no number, digest,
    identifier or ruled line. Separators, and tokens of nothing else, don't count."""
    if KNOWN.fullmatch(value):
        return False
    chars = sum(map(str.isalnum, value))

    def tokens(encoding: tiktoken.Encoding) -> int:
        return sum(any(map(str.isalnum, encoding.decode([token]))) for token in encoding.encode_ordinary(value))

    return all(chars < chars_per_token * tokens(encoding) for encoding in encodings)


def parts_of(text: str, start: int, end: int, separator: str) -> Iterator[tuple[int, int]]:
    """Start and end of each part of ``text[start:end]`` between separators."""
    for part in text[start:end].split(separator):
        yield start, start + len(part)
        start += len(part) + 1


def is_digest(text: str, start: int, end: int) -> bool:
    """Whether a hexadecimal string is as long as a common digest and all there is between blanks, '/' or '='."""
    before = text[max(0, start - CHECKSUM_CHARS - 1) : start]
    return end - start in DIGEST_LENGTHS and bool(DIGEST_START.search(before) and DIGEST_END.match(text, end))


def holds_identifier(value: str) -> bool:
    """Whether a part of a path or an assignment is a digest or the like, which makes the whole look random."""
    return any(len(part) >= RANDOM_CHARS and KNOWN.fullmatch(part) for part in re.split("[/=]", value))


def find_spans(text: str, encodings: tuple[tiktoken.Encoding, ...]) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of every secret, in that order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans.sort()
    starts = [start for start, _, _ in spans]
    reach = list(accumulate((end for _, _, end in spans), max))
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]

    def add_random(start: int, end: int, separators: str = SEPARATORS) -> None:
        value = text[start:end]
        if len(value) < RANDOM_CHARS or CHECKSUM.match(value) or KNOWN.fullmatch(value) or HEX.fullmatch(value):
            return
        before = bisect_left(starts, end)
        found = before and reach[before - 1] > start
        if not found and not holds_identifier(value) and is_random(value, encodings):
            spans.append((start, 3, end))
        elif separators:
            for part in parts_of(text, start, end, separators[0]):
                add_random(*part, separators[1:])

    for match in CANDIDATE.finditer(text):
        if not text.endswith(DATA_PREFIX, 0, match.start()):
            add_random(*match.span())
    return sorted(spans)


def default_rank_files() -> tuple[str, ...]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k"))


def secret_spans(docs: DataFrame, rank_files: tuple[str, ...] | None = None) -> DataFrame:
    """(doc_id, spans): each document's secrets as an array of (kind, start, end)."""
    paths = rank_files or default_rank_files()

    def batch(rows: pa.RecordBatch) -> dict:
        encodings = tokenizers(paths)
        spans = [
            [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text or "", encodings)]
            for text in rows.column("text").to_pylist()
        ]
        return {"doc_id": rows.column("doc_id"), "spans": spans}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def redact(docs: DataFrame, rank_files: tuple[str, ...] | None = None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mask``; other columns are as they were.

    Hexadecimal strings as long as a common digest stay, unless something assigns them to a secret's name
    or they are part of a longer string, as in keys with a prefix.
    """
    paths = rank_files or default_rank_files()

    def masked(text: str | None, encodings: tuple[tiktoken.Encoding, ...]) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for start, kind, end in find_spans(text, encodings):
            digest = KINDS[kind] == "hex" and is_digest(text, start, end)
            if end > done and not digest:
                if start >= done:
                    parts += [text[done:start], mask]
                done = end
        return "".join([*parts, text[done:]])

    def batch(rows: pa.RecordBatch) -> dict:
        encodings = tokenizers(paths)
        texts = [masked(text, encodings) for text in rows.column("text").to_pylist()]
        return dict(zip(rows.schema.names, rows.columns)) | {"text": texts}

    return map_batches(docs, batch, ddl(docs))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, all spans as text, and a digest of the pattern spans."""
    found = secret_spans(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    by_pattern = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        count("random"),
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
