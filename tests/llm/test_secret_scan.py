# All credentials here are made up for the tests.
import random
import re
import string

import pytest
from corpora import documents

from shoplytics.llm import secret_scan

PARTS = ["password", "Token", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "12345678", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef" * 2, "ſecret", "é", "\n"]


@pytest.fixture(scope="module")
def encodings():
    return secret_scan.tokenizers(secret_scan.default_rank_files())


def pattern_spans(text):
    """Matches of the three patterns, those that are too short dropped after matching."""
    name = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(name, text, re.A | re.I) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32])


def test_patterns_on_random_text(encodings):
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(12)))
        assert [s for s in secret_scan.find_spans(text, encodings) if s[1] < 3] == pattern_spans(text)


def test_random_strings_but_not_identifiers(encodings):
    key = "q8Zr2LmX9vTb4KpW7nYc3HdF"
    text = f"use {key} today"
    assert secret_scan.find_spans(text, encodings) == [(4, 3, 4 + len(key))]
    for harmless in (
        "123e4567-e89b-42d3-a456-426614174000",
        "12345678901234567890123",
        "D41D8CD98F00B204E9800998ECF8427E",
        "sha256-47DEQpj8HBSaTImW5JCeuQeRkm5NMpJWZG3hSuFU",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUA",
        "InternationalTelecommunicationUnion2024",
    ):
        assert secret_scan.find_spans(f"see {harmless} here", encodings) == []


def test_odd_documents(spark):
    texts = [None, "", 'token = "abcdefgh1234" é', "é😀 password: abcdefgh", "word " * 100_000 + "token=abcdefgh"]
    rows = {row.doc_id: [tuple(s) for s in row.spans] for row in secret_scan.secret_spans(documents(spark, texts, spans="x")).collect()}
    assert rows == {0: [], 1: [], 2: [("assign", 0, 21)], 3: [("assign", 3, 21)], 4: [("assign", 500_000, 500_014)]}


def test_redaction_keeps_all_else(spark):
    digest = "0123456789abcdef" * 2
    docs = documents(spark, ["a token=abcdefgh1 b", None, f"file {digest} ok", "clean"], spans="x")
    rows = {row.doc_id: row for row in secret_scan.redact(docs).collect()}
    assert [rows[i].text for i in range(4)] == ["a [SECRET] b", None, f"file {digest} ok", "clean"]
    assert rows[0].spans == "x"


def test_empty_table(spark):
    assert secret_scan.secret_spans(documents(spark, ["a"]).limit(0)).count() == 0


def test_words_around_a_key_do_not_hide_it(encodings):
    key = "q8Zr2LmX9vTb4KpW7nYc"
    for before in ("https://files.example.com/download/shared/documents/", "/account/reset/confirm/", "reset_link_of_the_account="):
        spans = secret_scan.find_spans(before + key, encodings)
        assert [end for start, kind, end in spans if kind == 3 and start <= len(before)] == [len(before + key)]


def test_keys_of_a_prefix_and_hexadecimal_digits(spark, encodings):
    digits = "3f9a1c7e5b2d8046a1e7c93b5d0f2846"
    keys = [f"{prefix}{digits}" for prefix in ("sk-", "SK", "key-")]
    assert all((0, 3, len(key)) in secret_scan.find_spans(key, encodings) for key in keys)
    kept = [digits, f"files/{digits}", f"md5={digits}.", f"md5-{digits}", f"sha256-{digits * 2}"]
    docs = documents(spark, [f"see {value} here" for value in keys + kept])
    texts = [row.text for row in sorted(secret_scan.redact(docs).collect())]
    assert texts == ["see [SECRET] here"] * 3 + [f"see {value} here" for value in kept]


def test_random_letters_without_a_digit(encodings):
    key = "qZrLmXvTbKpWnYcHdFgJ"
    assert secret_scan.find_spans(f"use {key} today", encodings) == [(4, 3, 4 + len(key))]
    for harmless in ("Donaudampfschifffahrtsgesellschaft", "-=" * 15, "_/" * 15, "internationalization/and/localization"):
        assert secret_scan.find_spans(f"see {harmless} here", encodings) == []


@pytest.mark.parametrize("harmless", [
    "/usr/lib/x86_64-linux-gnu/libstdc", "2021-03-04T12-30-55-0800-UTC", "mieszkania-na-sprzedaz-w-krakowie",
    "/wp-content/uploads/2019/07/IMG_20190712_183012", "kak-vybrat-noutbuk-dlya-raboty-2020",
    "wypozyczalnia-samochodow-gdansk", "tcp-10-0-0-1-443-established-2021", "como-hacer-una-tortilla-de-patatas",
])
def test_paths_addresses_and_dates_stay(encodings, harmless):
    assert secret_scan.find_spans(f"see {harmless} here", encodings) == []


def test_most_random_keys_are_found(encodings):
    rng = random.Random(3)
    for letters, least in ((string.ascii_letters + string.digits, 0.99), (string.ascii_lowercase, 0.85)):
        keys = ["".join(rng.choices(letters, k=24)) for _ in range(500)]
        assert sum((0, 3, 24) in secret_scan.find_spans(key, encodings) for key in keys) >= least * len(keys)
