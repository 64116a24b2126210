import os
import random

import numpy as np
import pyarrow as pa
from corpora import documents
from tokenizers import Tokenizer

from shoplytics.llm import token_files

PIECES = ["a", "the", " the", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "7", "漢", "😀", "'re", "'s", "'", "<|endoftext|>"]


def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_files_hold_the_tokens_in_order(spark, scratch):
    rng = random.Random(9)
    texts = [None, "", *("".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(300)), "word " * 50_000]
    docs = documents(spark, texts, start="clash", token_ids="clash")
    files = token_files.write_tokens(docs, scratch)
    rows = sorted(token_files.read_tokens(files).collect())
    tokenizer, start = library(), 0
    for doc_id, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_TOKEN]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    stored = spark.read.parquet(f"{scratch}/files").orderBy("base").collect()
    flat = np.concatenate([np.memmap(f"{file.path}.tokens", "<u2", "r") for file in stored])
    assert len(flat) == start
    assert flat.tobytes() == b"".join(np.frombuffer(row.token_ids, "<u4").astype("<u2").tobytes() for row in rows)


def test_chunks_are_cut_where_the_tokenizer_cuts():
    """Each text alone, as its neighbours in a batch must not change where it is cut."""
    rng = random.Random(10)
    pieces = [*PIECES, "\xa0", "\u2003", "\u3000\n", "\u2019", "\xc2", "\r\n", ",", "_", "t.", None]
    texts = [rng.choice(pieces) if rng.random() < 0.3 else "".join(filter(None, rng.choices(pieces, k=6))) for _ in range(2_000)]
    encoder = token_files.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    ids, counts = encoder.encode(pa.array(["left out", *texts]).slice(1))
    found = library().encode_batch([text or "" for text in texts], add_special_tokens=False)
    expected = [[*encoded.ids, token_files.END_TOKEN] for encoded in found]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_rows_without_id_and_empty_table(spark, scratch):
    docs = documents(spark, ["a b", "c"]).selectExpr("if(doc_id = 0, null, doc_id) AS doc_id", "text")
    rows = token_files.read_tokens(token_files.write_tokens(docs, f"{scratch}/a")).collect()
    assert sorted((row.start, row.doc_id) for row in rows) == [(0, None), (3, 1)]
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), f"{scratch}/b")).count() == 0
