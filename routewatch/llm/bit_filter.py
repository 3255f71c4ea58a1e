"""Bloom filters of a fixed size, built and tested with Spark SQL functions alone.

A filter is a small table of bit pieces. It answers whether a key may be among those it
was built from: never no for one that is, rarely yes for one that is not. Its size does
not grow with the data (16 MB at most), so it can always be sent to the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewatch.llm import tables

#: Cells of the filter: 2 ** 27 bits, 16 MB.
CELL_BITS = 27
#: Bits of one stored piece of the filter, as built by Spark's bitmap_construct_agg.
PIECE_BITS = 15


def _cells(key: Column) -> list[Column]:
    """The two cells of a key, from the two halves of one hash."""
    mask, hashed = (1 << CELL_BITS) - 1, F.xxhash64(key)
    return [part.bitwiseAND(F.lit(mask)).cast("int") for part in (hashed, F.shiftrightunsigned(hashed, 33))]


def build(rows: DataFrame, key: str, least_hits: int = 1) -> DataFrame:
    """The filter as pieces of bits, set where at least ``least_hits`` rows hit a cell."""
    low = (1 << PIECE_BITS) - 1
    return (
        rows.select(F.explode(F.array(*_cells(F.col(key)))).alias("cell"))
        .groupBy("cell").agg(F.count("*").alias("hits")).where(F.col("hits") >= least_hits)
        .groupBy(F.shiftright("cell", PIECE_BITS).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(F.lit(low)).cast("long")).alias("bits"))
    )


def mark(rows: DataFrame, key: str, pieces: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: whether all cells of the row's key are set."""
    columns = [F.col(c) for c in rows.columns]
    found = F.lit(True)
    out = rows
    for n, cell in enumerate(_cells(F.col(key))):
        piece, bits = f"__piece{n}", f"__bits{n}"
        out = out.join(
            F.broadcast(pieces.select(F.col("piece").alias(piece), F.col("bits").alias(bits))),
            F.shiftright(cell, PIECE_BITS) == F.col(piece), "left")
        bit = cell.bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
        byte = F.conv(F.hex(F.substring(F.col(bits), F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), bit.bitwiseAND(F.lit(7)))), F.lit(2)) == 1
        found = found & F.coalesce(is_set, F.lit(False))
    return out.select(*columns, found.alias(name))


def split(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``ids`` (one column of that name), and the others."""
    pieces = tables.stored(build(ids, key), "id_cells")
    marked = mark(rows, key, pieces, "__maybe")
    return marked.where("__maybe").drop("__maybe"), marked.where("not __maybe").drop("__maybe")


def only(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is among ``ids``; few others are shuffled to find them."""
    return split(rows, key, ids)[0].join(ids, key, "left_semi").select(*rows.columns)


def without(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is not among ``ids``; those that cannot be pass straight through."""
    maybe, others = split(rows, key, ids)
    return maybe.join(ids, key, "left_anti").select(*rows.columns).unionByName(others)
