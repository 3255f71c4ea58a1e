"""Reading CSV files whose quoted fields may hold line breaks, in parallel.

A line break ends a record unless a quoted field is open, which depends on all quotes before
it. Spark splits large files into blocks, so the quotes of every block are counted first. With
this small table each block knows how it begins, and puts its lines together by itself. Only
records that cross the border of two blocks are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A whole record, the end of one that began in an earlier block, or a beginning that goes on in the next.
WHOLE, END, BEGINNING = 0, 1, 2
#: Fields are taken as they are: nothing is trimmed, and line breaks stay.
OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}


def _in_block(lines: list[str], odd: np.ndarray, held: list[str], opened: bool) -> tuple[list[str], list[str], bool]:
    """Complete records of some lines, what is held back for the next ones, and whether a quote is open."""
    after = (np.cumsum(odd) + opened) % 2 == 1
    if not held and not after.any():
        return lines, [], False
    records, start = [], 0
    for end in np.flatnonzero(~after):
        records.append("\n".join([*held, *lines[start:end + 1]]))
        held, start = [], end + 1
    return records, [*held, *lines[start:]], bool(after[-1])


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records (``value``) of all CSV files under a path, header lines included."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("odd", quotes % 2 == 1)
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "start").agg(F.count_if("odd").alias("odd")).select(
        "file", "start", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1).alias("opened"))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(values: list[str], part: int) -> pd.DataFrame:
            return pd.DataFrame({"value": values, "file": block[0], "start": block[1], "part": part})

        block, held, opened, continues = None, [], False, False
        for batch in batches:
            for key, group in batch.groupby(["file", "start"], sort=False):
                if key != block:
                    if held:
                        yield rows(["\n".join(held)], END if continues else BEGINNING)
                    block, held, opened = key, [], bool(group["opened"].iloc[0])
                    continues = opened
                found, held, opened = _in_block(group["value"].tolist(), group["odd"].to_numpy(), held, opened)
                if found and continues:
                    yield rows(found[:1], END)
                    found, continues = found[1:], False
                if found:
                    yield rows(found, WHOLE)
        if held:
            yield rows(["\n".join(held)], END if continues else BEGINNING)

    # One row per block of a file (usually 128 MB), so the table of blocks can be sent to all tasks.
    parts = lines.join(F.broadcast(blocks), ["file", "start"]).select("value", "file", "start", "odd", "opened").mapInPandas(
        joined, "value string, file string, start long, part int")
    order = Window.partitionBy("file").orderBy("start", "part")
    crossing = parts.where(F.col("part") != WHOLE).withColumn("record", F.count_if(F.col("part") == BEGINNING).over(order))
    crossing = crossing.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("start", "part", "value"))).alias("parts"))
    return parts.where(F.col("part") == WHOLE).select("value").unionByName(
        crossing.select(F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value")))


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The declared columns of CSV files with a header line, which gives the order of the columns.

    Empty fields are null. Fails when a declared column is missing; others are ignored. All
    files under the path must have the same header. ``record`` is the text of the record.
    """
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ValueError(f"{path}: no header line")
    header = first[0].removesuffix("\r")
    names = [n.strip('"') for n in header.split(",")]
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    texts = T.StructType([T.StructField(n, T.StringType()) for n in names])
    record = F.regexp_replace("value", "\r$", "")
    rows = records(spark, path).select(record.alias("record")).where((F.col("record") != "") & (F.col("record") != header))
    rows = rows.withColumn("fields", F.from_csv("record", F.lit(", ".join(f"`{f.name}` string" for f in texts)), OPTIONS))
    return rows.select("record", *[
        F.nullif(F.col(f"fields.`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema.fields])
