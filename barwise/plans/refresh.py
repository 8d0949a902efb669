"""End-to-end warehouse refresh: responses to landed text to all models.

Every relation is replaced only after its new rows are written, so a run that
fails part way leaves the others as they were. The landed files come first,
``integrated`` is registered over them, and the six models are built from it.
The landed text is compressed, and holds each symbol's bar of a day about once.
A second run on the same input yields the same relations and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans import warehouse
from barwise.plans.ingest import land

RELATIONS = ["integrated", *warehouse.MODEL_RELATIONS]


def refresh(
    spark: SparkSession,
    bar_payloads: DataFrame,
    observation_payloads: DataFrame,
    location: str,
    database: str = "market",
    show_rows: int = 5,
) -> DataFrame:
    """Run ingest, landing and the models; one row per relation with its size."""
    landing_path = f"{location.rstrip('/')}/integrated"
    land(bar_payloads, observation_payloads, landing_path, compression="gzip")

    integrated = warehouse.register_landing_table(spark, f"{database}.integrated", landing_path)
    if show_rows:
        warehouse.preview(integrated, show_rows).show(truncate=False)
    sizes = warehouse.build_models(spark, f"{database}.integrated", f"{location.rstrip('/')}/models", database, few_copies=True)
    integrated_size = integrated.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("integrated").alias("relation"), "row_count"
    )
    return integrated_size.unionByName(sizes)
