import os
import random

import pytest
import tiktoken
from corpora import documents
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplytics.llm import byte_bpe

PIECES = ["a", "the", " the", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "7", "½", "漢", "😀", "́", "'re", "'s", "'", "l"]


@pytest.fixture(scope="module")
def ours():
    return byte_bpe.encoder(byte_bpe.default_rank_file())


@pytest.fixture(scope="module")
def theirs():
    ranks = byte_bpe.load_ranks(byte_bpe.default_rank_file())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES) | st.characters(exclude_categories=["Cs"])).map("".join), min_size=1))
def test_ids_equal_tiktoken(ours, theirs, texts):
    assert [ids.tolist() for ids in ours.encode(texts)] == [theirs.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("letters", ["a", "ab", "aab", "=", "漢", "abcdefghijklmnop"])
def test_very_long_pre_tokens(ours, theirs, letters):
    rng = random.Random(3)
    text = "".join(rng.choices(letters, k=50_000))
    assert ours.encode([text])[0].tolist() == theirs.encode_ordinary(text)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_every_token_encodes_to_itself(name):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    starts = [0]
    for token in ranks:
        starts.append(starts[-1] + len(token))
    ids, _ = byte_bpe.BytePairEncoder(ranks).merge(b"".join(ranks), byte_bpe.np.array(starts[:-1]))
    assert ids.tolist() == list(ranks.values())


def test_queue_pops_ranks_in_order():
    queue = byte_bpe.RankQueue(70_000)
    ranks = random.Random(1).choices(range(70_000), k=500)
    queue.push(byte_bpe.np.arange(500), byte_bpe.np.array(ranks, byte_bpe.np.uint32))
    popped = []
    while queue.buckets:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions.tolist()]
    assert popped == sorted((rank, position) for position, rank in enumerate(ranks))


def test_round_trip_of_odd_documents(spark):
    texts = ["plain text", None, "", " \n ", "naïve 漢字 😀", "x" * 300_000, "plain text"]
    docs = documents(spark, texts, token_ids="clash", decoded="clash")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert {row.doc_id: bytes(row.decoded).decode() for row in rows} == {i: text or "" for i, text in enumerate(texts)}


def test_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, ["a"]).limit(0))).count() == 0
