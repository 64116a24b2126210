"""The catalogue load: one clean product table from the typed and the text export.

The typed export leads. What it lacks, a single value or a whole product, comes
from the valid lines of the text export. Lines of one product that disagree on a
needed value leave it null, and the product is listed as a conflict. All tables
are replaced on every run, so running the job again leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.session import reliable_checkpoint
from shoplytics.sources import text_lines
from shoplytics.sources.tables import PRODUCT_COLUMNS


def merged_catalogue(products: DataFrame, line_products: DataFrame) -> DataFrame:
    """One row per product of canonical ``products`` or parsed ``line_products``.

    Has the canonical columns and ``conflicts``, the names of the columns left
    null because the lines disagree. Text is compared exactly, and an empty text
    is a value.
    """
    values = [name for name in PRODUCT_COLUMNS if name != "product_id"]
    # Repeated lines collapse here; least and greatest are equal only if all lines agree.
    ranges = [f(name).alias(f"{side}_{name}") for name in values for side, f in (("low", F.min), ("high", F.max))]
    lines = line_products.groupBy("product_id").agg(*ranges)
    merged = products.distinct().join(lines, "product_id", "full")
    disagree = {name: F.col(name).isNull() & (F.col(f"low_{name}") != F.col(f"high_{name}")) for name in values}
    return merged.select(
        "product_id",
        *[F.when(~F.coalesce(disagree[name], F.lit(False)), F.coalesce(name, f"low_{name}")).alias(name) for name in values],
        F.array_compact(F.array(*[F.when(disagree[name], F.lit(name)) for name in values])).alias("conflicts"),
    )


def run(
    spark: SparkSession, products: DataFrame, lines: DataFrame, catalogue: str, quarantine: str, conflicts: str
) -> DataFrame:
    """Write the merged table to ``catalogue``, malformed lines with a reason to ``quarantine``, and
    products whose lines disagree, with the columns, to ``conflicts``; returns the written table.

    Takes canonical products and the lines of the text export.
    """
    # Both outputs need this join, so it is stored once.
    merged = reliable_checkpoint(merged_catalogue(products, text_lines.parse_product_lines(lines)))
    merged.select(*PRODUCT_COLUMNS).write.mode("overwrite").parquet(catalogue)
    disputed = merged.where(F.size("conflicts") > 0).select("product_id", "conflicts")
    disputed.write.mode("overwrite").parquet(conflicts)
    text_lines.quarantine_product_lines(lines).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(catalogue)
