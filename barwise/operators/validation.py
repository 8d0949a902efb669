"""Checks that flag bad responses and elements for quarantine.

Flags are computed on every delivered row with JVM-side array functions and
exploded into small (response, position, reason) rows; repeated deliveries
of one response produce identical flags, which a final ``distinct`` over the
flag rows (not over the payloads) removes. Nothing fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.parsing import is_decimal_number, is_iso_date


def bar_payload_flags(payloads: DataFrame) -> DataFrame:
    """Flag rows: response_id, symbol, index (NULL for response-level) and reason.

    Response level: ``no_results`` (NULL list), ``unordered`` (a non-NULL t
    below an earlier element's t). Element level: ``no_timestamp``,
    ``duplicate_t`` (t equal to an earlier element's t in the list),
    ``missing_value`` (any of v, vw, o, c, h, l, n NULL) and ``bad_range``
    (l <= 0, h < l, or o or c outside [l, h]; NULL comparisons do not flag).
    """
    running = F.aggregate(
        "results",
        F.struct(F.lit(None).cast("long").alias("hi"), F.lit(False).alias("bad")),
        lambda acc, x: F.struct(
            F.greatest(acc["hi"], x["t"]).alias("hi"),
            (acc["bad"] | F.coalesce(x["t"] < acc["hi"], F.lit(False))).alias("bad"),
        ),
    )
    response = payloads.select(
        "response_id",
        "symbol",
        F.when(F.col("results").isNull(), F.lit("no_results"))
        .when(running["bad"], F.lit("unordered"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())

    # Whether each element's t repeats an earlier element's t, decided inside
    # the row: sort (t, position) pairs once, flag neighbours with equal t,
    # sort the flags back into list order and explode them zipped with the
    # elements. No element is shuffled to find repeats within its own list.
    pairs = F.array_sort(F.transform("results", lambda x, i: F.named_struct(F.lit("t"), x["t"], F.lit("i"), i)))
    sorted_pairs = F.col("_pairs")
    flagged = F.transform(
        sorted_pairs,
        lambda p, k: F.named_struct(
            F.lit("i"),
            p["i"],
            F.lit("d"),
            F.coalesce((k > 0) & (p["t"] == F.get(sorted_pairs, k - 1)["t"]), F.lit(False)),
        ),
    )
    flags = F.transform(F.array_sort(flagged), lambda f: f["d"])
    elements = (
        payloads.select("response_id", "symbol", "results", pairs.alias("_pairs"))
        .select("response_id", "symbol", "results", flags.alias("_flags"))
        .select("response_id", "symbol", F.posexplode(F.arrays_zip("results", "_flags")).alias("index", "z"))
        .select(
            "response_id",
            "symbol",
            F.col("index").cast("int").alias("index"),
            F.col("z._flags").alias("_repeat"),
            "z.results.*",
        )
    )
    missing = F.lit(False)
    for f in ["v", "vw", "o", "c", "h", "l", "n"]:
        missing = missing | F.col(f).isNull()
    l, h, o, c = F.col("l"), F.col("h"), F.col("o"), F.col("c")
    bad_range = (
        F.coalesce(l <= 0, F.lit(False))
        | F.coalesce(h < l, F.lit(False))
        | F.coalesce((o < l) | (o > h), F.lit(False))
        | F.coalesce((c < l) | (c > h), F.lit(False))
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("t").isNull(), F.lit("no_timestamp")),
            F.when(F.col("_repeat"), F.lit("duplicate_t")),
            F.when(missing, F.lit("missing_value")),
            F.when(bad_range, F.lit("bad_range")),
        )
    )
    element = elements.select("response_id", "symbol", "index", F.explode(reasons).alias("reason"))
    flags = response.select("response_id", "symbol", F.lit(None).cast("int").alias("index"), "reason").unionByName(
        element
    )
    return flags.distinct()


def observation_flags(payloads: DataFrame) -> DataFrame:
    """Flag rows: response_id, series_id, index (NULL for response-level) and reason.

    ``no_observations`` for a NULL list; per element ``bad_date`` (not a real
    yyyy-MM-dd date), ``missing_value`` ('.', empty or absent) and
    ``bad_value`` (other text that is not a decimal number).
    """
    response = payloads.where(F.col("observations").isNull()).select(
        "response_id", "series_id", F.lit(None).cast("int").alias("index"), F.lit("no_observations").alias("reason")
    )
    elements = payloads.select(
        "response_id", "series_id", F.posexplode("observations").alias("index", "e")
    ).select("response_id", "series_id", F.col("index").cast("int").alias("index"), "e.date", "e.value")
    value = F.col("value")
    is_missing = value.isNull() | (value == ".") | (value == "")
    reasons = F.array_compact(
        F.array(
            F.when(~is_iso_date("date"), F.lit("bad_date")),
            F.when(is_missing, F.lit("missing_value")),
            F.when(~is_missing & ~is_decimal_number(value), F.lit("bad_value")),
        )
    )
    element = elements.select("response_id", "series_id", "index", F.explode(reasons).alias("reason"))
    return response.unionByName(element)
