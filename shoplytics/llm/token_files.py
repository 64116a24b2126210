"""Token ids as flat binary files, the form in which training jobs map a corpus into memory.

Documents are written in ascending order of their ids, each partition to a file
of its own: ``*.tokens`` holds the token ids of all its documents one after
another as unsigned integers (16 bits if the vocabulary allows, else 32), each
document closed by an end token, and ``*.documents`` holds 64-bit pairs of a
document's id and the offset of its end. All files together are one long array:
a file's base, the number of tokens before it, is the prefix sum of the file
sizes and stands with its name in the ``files`` table.

A task that is repeated writes under new names, and only the names it returns
are in the table, so lost executors leave no half-written file in the corpus.

Null texts count as empty and have only the end token. Rows without an id come
first. Rows that repeat an id are written each, in any order.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shoplytics.llm.tables import bounded, read_table, stored
from shoplytics.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN = 0
NO_ID = np.iinfo(np.int64).min
READ_TOKENS = 2_000_000

CACHED_CHUNKS = 1_000_000
JOINED_CHUNKS = 500
# Unicode White_Space, by the bytes of its characters in UTF-8.
SPACES = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WIDE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
WIDE_LEADS = np.isin(np.arange(256), [c[0] for c in WIDE_SPACES])
ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

FILES = "part int, path string, documents long, tokens long, width int"
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"


def chunk_offsets(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where chunks start in UTF-8 texts laid end to end, and the end of the last; an empty chunk closes each text.

    A chunk is a word with the blank before it, what follows a word from its first
    punctuation mark on, or white space up to the last character before a word.
    """
    space = SPACES[data]
    narrow = space.copy()
    leads = np.flatnonzero(WIDE_LEADS[data])
    padded = np.append(data, np.zeros(2, np.uint8))
    wide = []
    for size in (2, 3):
        codes = sum(padded[leads + i].astype(np.int64) << 8 * (size - 1 - i) for i in range(size))
        found = leads[np.isin(codes, [int.from_bytes(c) for c in WIDE_SPACES if len(c) == size])]
        wide.append((found, size))
        for i in range(size):
            space[found + i] = True
    starts = np.append(0, ends[:-1])
    filled = starts < ends
    before_word = np.append(~space[1:], False)[: len(data)]
    before_word[ends[filled] - 1] = False
    cut = narrow & before_word
    for found, size in wide:
        cut[found] |= before_word[found + size - 1]
    # Only a blank belongs to the word after it.
    cut[1:] |= np.where(space[1:], ~space[:-1], space[:-1] & (data[:-1] != ord(" ")))
    cut[1:] |= ALPHANUMERIC[data[:-1]] & PUNCTUATION[data[1:]]
    cut[starts[filled]] = True
    return np.append(np.sort(np.concatenate([np.flatnonzero(cut), ends]), kind="stable"), len(data))


class ChunkEncoder:
    """Encodes texts by a byte-level tokenizer, each distinct chunk once.

    Byte-level tokenizers cut before a blank that text follows, around other white
    space and between a word and punctuation, so chunks cut there are encoded
    independently of each other.
    When the cache is full it keeps only what the texts at hand use.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # Each character of a byte-level token stands for one byte.
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = len(token)
        # The empty chunk closes a text.
        self.ids: dict[str, bytes] = {"": END_TOKEN.to_bytes(self.width, "little")}

    def learn(self, missing: list[str]) -> None:
        """Put the ids of chunks into the cache."""
        words = [chunk for chunk in missing if chunk[0] == " " and not chunk.isspace()]
        others = list(set(missing).difference(words))
        # Words with a blank before them are cut apart again after encoding them together.
        joined = ["".join(words[i : i + JOINED_CHUNKS]) for i in range(0, len(words), JOINED_CHUNKS)]
        for chunks, texts_of_chunks in ((words, joined), (others, others)):
            found = self.tokenizer.encode_batch_fast(texts_of_chunks, add_special_tokens=False)
            ids = np.array([i for encoded in found for i in encoded.ids], f"<u{self.width}")
            starts = np.append(0, np.cumsum(self.token_bytes[ids]))
            ends = np.cumsum([0, *(len(chunk.encode()) for chunk in chunks)])
            cuts = (np.searchsorted(starts, ends) * self.width).tolist()
            data = ids.tobytes()
            self.ids.update(zip(chunks, map(data.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their number for each text, end tokens included."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        offsets = chunk_offsets(data, ends[1:] - ends[0])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).dictionary_encode()
        distinct, places = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), chunks.indices.to_numpy()
        if len(self.ids) > CACHED_CHUNKS:
            self.ids = {chunk: self.ids[chunk] for chunk in distinct if chunk in self.ids}
        self.learn([chunk for chunk in distinct if chunk not in self.ids])

        known = [self.ids[chunk] for chunk in distinct]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.width
        counts = sizes[places]
        reached = np.cumsum(counts)
        shifts = (np.cumsum(sizes) - sizes)[places] - (reached - counts)
        ids = np.frombuffer(b"".join(known), f"<u{self.width}")[np.arange(reached[-1]) + np.repeat(shifts, counts)]
        return ids, np.diff(reached[offsets[1:] == offsets[:-1]], prepend=0)


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder and cache for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The store of a local path or of any URI that Arrow can open."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path)) if ":/" in path else (pafs.LocalFileSystem(), path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the tokens of ``docs`` under ``folder``; returns the ``files`` table (FILES and ``base``), stored there too."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = to_arrow_schema(StructType.fromDDL(FILES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(path)
        part = TaskContext.get().partitionId()
        name = f"{folder.rstrip('/')}/{part:05d}-{uuid.uuid4().hex}"
        store, local = filesystem(name)
        store.create_dir(os.path.dirname(local), recursive=True)
        ids, lengths = [], []
        with store.open_output_stream(f"{local}.tokens") as tokens:
            for batch in batches:
                for rows in bounded(batch):
                    encoded, counts = encoder.encode(rows.column("text"))
                    tokens.write(encoded.tobytes())
                    lengths += counts.tolist()
                    ids.append(rows.column("doc_id").fill_null(NO_ID).to_numpy())
        if lengths:
            index = np.column_stack([np.concatenate(ids), np.cumsum(lengths)])
            with store.open_output_stream(f"{local}.documents") as documents:
                documents.write(index.astype("<i8").tobytes())
            row = [part, name, len(lengths), sum(lengths), encoder.width]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, target)], schema=target)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, FILES))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    bases = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    files = files.join(F.broadcast(bases), "part")
    files.write.parquet(f"{folder.rstrip('/')}/files")
    return files


def read_tokens(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document; token_ids are little-endian unsigned 32-bit integers."""
    target = to_arrow_schema(StructType.fromDDL(DOCUMENTS))

    def mapped(path: str, kind: str) -> np.ndarray:
        store, local = filesystem(path)
        if isinstance(store, pafs.LocalFileSystem):
            return np.memmap(local, kind, "r")
        with store.open_input_file(local) as file:
            return np.frombuffer(file.read_buffer(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            tokens = mapped(f"{file['path']}.tokens", f"<u{file['width']}")
            ids, ends = mapped(f"{file['path']}.documents", "<i8").reshape(-1, 2).T
            starts = np.append(0, ends[:-1])
            part = starts // READ_TOKENS
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(ids)]
            for low, high in zip(cuts, cuts[1:]):
                found = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[low:high], ends[low:high])]
                columns = [
                    pa.array(ids[low:high], mask=ids[low:high] == NO_ID),
                    pa.array(starts[low:high] + file["base"]),
                    pa.array(ends[low:high] - starts[low:high]),
                    pa.array(found, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return files.mapInArrow(read, DOCUMENTS)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens to a new folder, and report each document's place and checksum as read back."""
    files = write_tokens(read_table(spark, folder, "documents"), run_folder(spark, "tokens"))
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
