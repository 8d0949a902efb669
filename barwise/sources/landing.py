"""Landed comma-separated text: strict scan, quarantine and writer.

A landed file has one header line and one bar per line in the 14 landing
columns. Earlier ingest runs wrote some junk (trade counts as ``12.0``,
carriage returns, cut lines, stray commas, repeated headers), so lines are
parsed field by field with strict rules: a field is NULL when it is empty or
does not parse as its column's type, and a line with the wrong number of
fields can be set apart for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions.parsing import (
    is_decimal_number,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_long,
)
from barwise.session import read_table

_PARSERS = {
    "date": parse_iso_date,
    "int": parse_int,
    "bigint": parse_long,
    "double": parse_decimal,
}


def _type_name(field) -> str:
    return {
        "DateType()": "date",
        "IntegerType()": "int",
        "LongType()": "bigint",
        "DoubleType()": "double",
        "StringType()": "string",
    }[repr(field.dataType)]


def load_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``landing_lines`` Parquet table (file_id, line_no, line)."""
    return read_table(spark, folder, "landing_lines", schemas.LANDING_LINE)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not line 1 of a file, not empty, not a header.

    One trailing carriage return is removed first. ``line_no`` is optional;
    without it (text read straight from files) header lines are recognized
    by their text alone.
    """
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line")
    )
    out = lines.withColumn("line", text)
    keep = (F.col("line") != F.lit("")) & (F.col("line") != F.lit(schemas.LANDING_HEADER))
    if "line_no" in lines.columns:
        keep = keep & (F.col("line_no") != F.lit(1))
    return out.where(keep)


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _typed_field(fields: Column, position: int, field) -> Column:
    raw = F.nullif(F.get(fields, position), F.lit(""))
    kind = _type_name(field)
    if kind == "string":
        return raw.alias(field.name)
    return _PARSERS[kind](raw).cast(field.dataType).alias(field.name)


def parse_landing(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed landing rows from raw text lines.

    Fields map by position to the 14 landing columns; missing trailing
    fields are NULL and extra fields are ignored. ``keep`` passes source
    columns (such as file_id and line_no) through ahead of the 14 columns.
    """
    rows = data_lines(lines).select(*keep, _fields(F.col("line")).alias("_f"))
    return rows.select(
        *keep,
        *[_typed_field(F.col("_f"), i, f) for i, f in enumerate(schemas.LANDING.fields)],
    )


def scan_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of the ``landing_lines`` table under ``folder``."""
    return parse_landing(load_landing_lines(spark, folder))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows of every landed text file under ``path``.

    Reads the files as lines and applies the same strict parse as
    :func:`parse_landing`; each file's header line is recognized by its text.
    """
    return parse_landing(spark.read.text(path).withColumnRenamed("value", "line"))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the landing schema, with a reason.

    ``field_count`` when a line has other than 14 comma-separated fields,
    else ``bad_field`` when a non-empty field does not parse as its column's
    type. Returns file_id, line_no, reason and the line as stored.
    """
    cleaned = data_lines(lines.withColumn("stored", F.col("line")))
    fields = _fields(F.col("line"))
    bad = []
    for i, field in enumerate(schemas.LANDING.fields):
        kind = _type_name(field)
        if kind == "string":
            continue
        raw = F.get(fields, i)
        parsed = _PARSERS[kind](raw)
        if kind == "double":
            ok = is_decimal_number(raw)
        else:
            ok = parsed.isNotNull()
        bad.append((raw != F.lit("")) & ~ok)
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = F.when(F.size(fields) != F.lit(len(schemas.LANDING_COLUMNS)), F.lit("field_count")).when(
        any_bad, F.lit("bad_field")
    )
    return cleaned.select(
        "file_id",
        "line_no",
        reason.alias("reason"),
        F.col("stored").alias("line"),
    ).where(F.col("reason").isNotNull())


def write_landing(df: DataFrame, path: str, quote: str = '"', compression: str = "none") -> None:
    """Write integrated rows as comma-separated text with a header per file.

    Fields follow the 14 landing columns; NULL is an empty field, integers
    carry no fraction and doubles use Java's shortest round-trip form.
    White space inside values is kept (symbols may carry a trailing space).
    The folder's previous contents are replaced; an unwritable folder fails
    the job. An empty ``quote`` writes quotation marks inside values as they are,
    which suits values without commas. Readers find the ``compression`` by the files' names.
    """
    (
        df.select(*schemas.LANDING_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", False)
        .option("quote", quote)
        .option("dateFormat", "yyyy-MM-dd")
        .option("compression", compression)
        .csv(path)
    )


def consolidate(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The current landing row of every symbol and date over all landed runs.

    Of all rows of a symbol and date the one from the file landed last counts,
    then the larger file_id and line_no; a file missing in ``files`` counts as
    landed before all others. Lines with other than 14 fields and rows without
    symbol or date are left out. NULL fields of the row stay NULL. Adds the row's
    ``file_id`` and ``landed_at``.
    """
    whole = lines.where(F.size(_fields(F.col("line"))) == len(schemas.LANDING_COLUMNS))
    rows = parse_landing(whole, keep=("file_id", "line_no")).where("symbol is not null and date is not null")
    values = [c for c in schemas.LANDING_COLUMNS if c not in ("symbol", "date")]
    latest = F.max(F.struct("landed_at", "file_id", "line_no", *values)).alias("latest")
    current = rows.join(files.select("file_id", "landed_at"), "file_id", "left").groupBy("symbol", "date").agg(latest)
    return current.select("symbol", "date", "latest.*").select(*schemas.LANDING_COLUMNS, "file_id", "landed_at")


#: Landing columns that a missing value may take from the current bar of the same day.
_MENDABLE = [
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "close_price",
    "highest_price",
    "lowest_price",
    "number_of_trades",
]


def split_by_width(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines with exactly the 14 fields of the landing schema, and the others."""
    fits = F.size(_fields(F.col("line"))) == len(schemas.LANDING_COLUMNS)
    return lines.where(fits), data_lines(lines).where(~fits)


def repair(lines: DataFrame, bars: DataFrame) -> DataFrame:
    """Landing rows with missing values filled in where the right value is known.

    ``lines`` have 14 fields each, ``bars`` are current bars. An integer written with
    a zero fraction, such as ``12345.0``, is read as that integer. Volume, prices and
    trade count still missing then come from the latest bar of the same symbol and
    date. Values that could be read never change. ``mended`` counts the filled columns
    of a row.
    """
    fields = _fields(F.col("line"))
    whole = {
        field.name: F.regexp_extract(F.get(fields, i), r"^([+-]?[0-9]+)\.0+$", 1).try_cast(field.dataType)
        for i, field in enumerate(schemas.LANDING.fields)
        if _type_name(field) in ("int", "bigint")
    }
    rows = data_lines(lines).select(
        "file_id",
        "line_no",
        F.struct(*[_typed_field(fields, i, f) for i, f in enumerate(schemas.LANDING.fields)]).alias("read"),
        F.struct(*[value.alias(name) for name, value in whole.items()]).alias("whole"),
    )
    latest = bars.groupBy(F.col("symbol").alias("bar_symbol"), F.col("date").alias("bar_date")).agg(
        F.max_by(F.struct(*_MENDABLE), "timestamp").alias("bar")
    )
    joined = rows.join(latest, (F.col("read.symbol") == F.col("bar_symbol")) & (F.col("read.date") == F.col("bar_date")), "left")

    def final(name: str) -> Column:
        sources = [f"read.{name}"] + [f"whole.{name}"] * (name in whole) + [f"bar.{name}"] * (name in _MENDABLE)
        return F.coalesce(*sources)

    mended = [(F.col(f"read.{c}").isNull() & final(c).isNotNull()).cast("int") for c in schemas.LANDING_COLUMNS]
    return joined.select(
        "file_id", "line_no", *[final(c).alias(c) for c in schemas.LANDING_COLUMNS], sum(mended, F.lit(0)).alias("mended")
    )
