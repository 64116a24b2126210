"""Small document tables that the tests of this folder build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None], **extra: str) -> DataFrame:
    """A document for each text, numbered from 0; ``extra`` adds text columns of one value."""
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, value in extra.items():
        df = df.selectExpr("*", f"'{value}' AS `{name}`")
    return df


def sentence(rng: random.Random, words: int, vocabulary: int = 500) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]
