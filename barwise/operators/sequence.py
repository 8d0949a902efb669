"""Row-based sequence metrics (previous-row return, trailing row average)
over data with heavy row repetition.

Landed bars repeat: every ingest run lands the benchmark symbol again, the
same line is sometimes written twice, and a many-to-many join on date
repeats each bar once per matching macro row. A plain
``Window.partitionBy("symbol")`` over those rows would sort every copy of a
hot symbol in one task. Instead:

1. rows are run-length compressed with a ``groupBy`` on the row tuple and a
   summed weight (map-side pre-aggregation, so copies collapse before any
   shuffle);
2. every run is expanded to at most ``frame_rows`` copies. That is exact:
   a frame of ``frame_rows`` rows never reaches back more than
   ``frame_rows - 1`` rows into an earlier run, and the copies of a run are
   identical, so Spark's own window (``lag`` and ``avg`` over
   ``ROWS BETWEEN frame_rows - 1 PRECEDING AND CURRENT ROW``, whole-stage
   code generated) over the capped rows gives, row for row, what it would
   give over all copies;
3. copies past ``frame_rows`` all share the values of the last capped copy
   (their frame lies inside the run), so they leave as one row with a
   repetition count;
4. :func:`expand_counts` turns counts back into rows, in bounded chunks
   that are shuffled across tasks before being generated, or aggregates
   weight by the count and never expand at all.

A window partition then holds at most ``frame_rows`` rows per distinct
run, which the calendar and restated values bound, never the number of
copies. Rows without a partition value (cut landing lines) form one group
that nothing bounds, not even within one date; it is numbered in order and
windowed in blocks, each with the few rows before it that its frames reach
back to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.functions.indicators import daily_return
from barwise.session import scratch_path

# Rows generated per chunk when repeated rows are expanded.
EXPAND_CHUNK_ROWS = 100_000
# Rows of one window task when a sequence without groups is cut into blocks.
BLOCK_ROWS = 100_000


def _capped_window_metrics(
    grouped: DataFrame,
    single: DataFrame,
    partition_col: str,
    order_cols: Sequence[str],
    value_col: str,
    frame_rows: int,
) -> DataFrame:
    """Expand runs (with weight ``_w``) to at most ``frame_rows`` copies and
    add ``_r`` (return against the previous row) and ``_a`` (trailing mean)
    with Spark's window functions. Adds ``_copy`` (1-based copy number).

    ``grouped`` holds the runs with a partition value, already shuffled by it: copies
    are made after the shuffle. ``single`` holds those without one."""
    copies = F.explode(F.sequence(F.lit(1), F.least(F.col("_w"), F.lit(frame_rows)).cast("int")))
    ascending = [F.col(c).asc_nulls_last() for c in (*order_cols, "_copy")]

    def with_metrics(rows: DataFrame, w: WindowSpec) -> DataFrame:
        return rows.withColumn("_r", daily_return(value_col, F.lag(value_col).over(w))).withColumn(
            "_a", F.avg(value_col).over(w.rowsBetween(-(frame_rows - 1), 0))
        )

    blocks = _overlapping_blocks(single.withColumn("_copy", copies), ascending, frame_rows - 1)
    ungrouped = with_metrics(blocks, Window.partitionBy("_block").orderBy("_at")).where(~F.col("_carried"))
    return with_metrics(grouped.withColumn("_copy", copies), Window.partitionBy(partition_col).orderBy(*ascending)).unionByName(
        ungrouped.drop("_at", "_block", "_carried")
    )


def numbered(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``_at``, their place from 0 in the order of all rows.

    A range shuffle sorts them over many tasks and they are stored that way, so that
    places don't change when a task runs again. A row's place is its place within its
    range plus the sizes of the ranges before, one number for each range.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "numbered")
    in_ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts the rows of a partition in its lower 33 bits.
    in_ranges.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return stored.join(F.broadcast(starts), "_range").withColumn("_at", place).drop("_range", "_start")


def _overlapping_blocks(rows: DataFrame, order: Sequence[Column], reach: int) -> DataFrame:
    """Cut one long sequence into blocks that each begin with the ``reach`` rows before them.

    Adds the place ``_at``, the ``_block`` and whether the row is ``_carried`` in from
    the block before. Windows of up to ``reach`` earlier rows can then run block by block.
    """
    block = F.floor(F.col("_at") / BLOCK_ROWS)
    reached = F.floor((F.col("_at") + reach) / BLOCK_ROWS)
    return (
        numbered(rows, order)
        .withColumn("_block", F.explode(F.sequence(block, reached)))
        .withColumn("_carried", F.col("_block") > block)
    )


def sequence_metrics(
    rows: DataFrame,
    partition_col: str,
    order_cols: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    frame_rows: int = 50,
    return_name: str = "daily_return",
    average_name: str = "moving_avg_50",
    count_name: str = "_count",
    few_copies: bool = False,
) -> DataFrame:
    """Add a previous-row return and a trailing ``frame_rows``-row average.

    ``rows`` may repeat; ``weight_col`` (optional) says how many times each
    row counts. Within each ``partition_col`` group (NULL forms one group)
    rows are ordered by ``order_cols`` ascending with NULLs last;
    ``order_cols`` must name every column of the row. For every (expanded)
    row:

    * ``return_name`` = (value - previous row's value) / previous value,
      NULL on the group's first row, a NULL value or a previous value of 0;
    * ``average_name`` = mean of the non-NULL values of this row and up to
      ``frame_rows - 1`` rows before it.

    Copies are counted before rows are shuffled to their group. With ``few_copies``
    they are counted there, which saves a shuffle where rows hardly repeat.

    Returns the compressed result: the row columns, the two metrics and
    ``count_name``, how many expanded rows carry exactly these values.
    """
    tuple_cols = list(order_cols)
    if partition_col not in tuple_cols:
        tuple_cols = [partition_col, *tuple_cols]
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")

    def runs(part: DataFrame) -> DataFrame:
        return part.groupBy(*tuple_cols).agg(F.sum(weight).alias("_w")).where(F.col("_w") > 0)

    named, unnamed = rows.where(F.col(partition_col).isNotNull()), rows.where(F.col(partition_col).isNull())
    grouped = runs(named.repartition(partition_col)) if few_copies else runs(named).repartition(partition_col)
    metrics = _capped_window_metrics(grouped, runs(unnamed), partition_col, order_cols, value_col, frame_rows)

    value = F.col(value_col)
    one = F.struct(F.col("_r").alias("r"), F.col("_a").alias("a"), F.lit(1).cast("long").alias("n"))
    tail = F.struct(
        daily_return(value, value).alias("r"), F.col("_a").alias("a"), (F.col("_w") - frame_rows).alias("n")
    )
    has_tail = (F.col("_copy") == frame_rows) & (F.col("_w") > frame_rows)
    out = metrics.withColumn("_out", F.when(has_tail, F.array(one, tail)).otherwise(F.array(one)))
    # explode_outer: the array is never empty, and the outer form keeps the
    # optimizer from copying the array expression into a size filter.
    return out.select(*tuple_cols, F.explode_outer("_out").alias("_m")).select(
        *tuple_cols,
        F.col("_m.r").alias(return_name),
        F.col("_m.a").alias(average_name),
        F.col("_m.n").alias(count_name),
    )


def run_sequence_metrics(
    rows: DataFrame,
    partition_col: str,
    order_cols: Sequence[str],
    value_col: str,
    frame_rows: int = 50,
    return_name: str = "daily_return",
    average_name: str = "moving_avg_50",
    count_name: str = "_count",
) -> DataFrame:
    """:func:`sequence_metrics` for rows whose other columns vary from copy to copy.

    The metrics of a row depend only on the values before it, so rows are
    grouped into *runs*: rows sharing the order columns up to and including
    ``value_col`` (for bars: symbol, date and close). Only the first
    ``frame_rows`` places of a run can differ in their metrics. The rows that
    take them are picked with a rank filter (a partial per-group limit before
    the shuffle), and the window runs over those, so its size is bounded by the
    calendar and restated values, not by how many copies or variants a run
    holds. All later rows take the values of the run's last such place; they
    come from one join with the few runs that are long enough to have one.
    ``order_cols`` must list every column of the row, with at least one after
    ``value_col``.
    """
    k = list(order_cols).index(value_col)
    run_cols = [partition_col, *order_cols[: k + 1]]
    rest = list(order_cols[k + 1 :])
    tuple_cols = [partition_col, *order_cols]

    tuples = rows.groupBy(*tuple_cols).agg(F.count(F.lit(1)).alias("_w"))
    in_run = Window.partitionBy(*run_cols).orderBy(*[F.col(c).asc_nulls_last() for c in rest])
    before = F.sum("_w").over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    first = (
        tuples.withColumn("_rank", F.row_number().over(in_run))
        .where(F.col("_rank") <= frame_rows)
        .withColumn("_before", F.coalesce(before, F.lit(0)))
        .where(F.col("_before") < frame_rows)
        .withColumn("_w", F.least(F.col("_w"), frame_rows - F.col("_before")))
        .drop("_rank")
    )
    grouped = first.where(F.col(partition_col).isNotNull()).repartition(partition_col)
    single = first.where(F.col(partition_col).isNull())
    heads = _capped_window_metrics(grouped, single, partition_col, order_cols, value_col, frame_rows)

    # NULLs last, as in the windows.
    place = F.struct(*[part for i, c in enumerate(rest) for part in (F.isnull(c).alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
    full = heads.where(F.col("_before") + F.col("_copy") == frame_rows).select(
        *[F.col(c).alias(f"_run_{c}") for c in run_cols], place.alias("_last"), F.col("_w").alias("_taken"), "_a"
    )
    same_run = [F.col(c).eqNullSafe(F.col(f"_run_{c}")) for c in run_cols]
    left = F.col("_w") - F.when(place == F.col("_last"), F.col("_taken")).otherwise(0)
    value = F.col(value_col)
    tails = tuples.join(full, [*same_run, place >= F.col("_last")]).select(
        *tuple_cols, daily_return(value, value).alias(return_name), F.col("_a").alias(average_name), left.alias(count_name)
    )
    return heads.select(
        *tuple_cols, F.col("_r").alias(return_name), F.col("_a").alias(average_name), F.lit(1).cast("long").alias(count_name)
    ).unionByName(tails.where(F.col(count_name) > 0))


def cut_counts(
    rows: DataFrame, count_col: str = "_count", chunk_rows: int = EXPAND_CHUNK_ROWS, spread: bool = False
) -> DataFrame:
    """Cut rows carrying a repetition count into rows that stand for at most ``chunk_rows`` copies.

    With ``spread`` they are shuffled over all columns and the chunk number, so the
    copies of a row repeated millions of times can be generated by many tasks. Rows
    that are stored need no such shuffle: in their order they take far less room.
    """
    columns = [c for c in rows.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunk = F.lit(chunk_rows).cast("long")
    chunks = rows.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long")))
    )
    if spread:
        chunks = chunks.repartition(F.xxhash64(*columns, "_chunk"))
    return chunks.select(*columns, F.least(chunk, n - F.col("_chunk") * chunk).alias(count_col))


def expand_counts(rows: DataFrame, count_col: str = "_count", chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """Turn rows carrying a repetition count into that many plain rows.

    Only compact rows are shuffled (:func:`cut_counts`) before the copies are
    generated.
    """
    columns = [c for c in rows.columns if c != count_col]
    copies = F.array_repeat(F.lit(1), F.col(count_col).cast("int"))
    return cut_counts(rows, count_col, chunk_rows, spread=True).select(*columns, F.explode(copies).alias("_one")).select(*columns)
