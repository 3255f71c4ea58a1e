"""Reading tables with a declared schema, and writing text tables with headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewatch.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  headers: dict | None = None) -> DataFrame:
    """Read ``path`` and return exactly the declared columns and types.

    Fails when a declared column is missing; extra columns are ignored. Values are
    cast to the declared types, so a file written with e.g. int steps still reads.
    ``headers`` maps display headers to column names, for files written for people.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path)
    elif fmt == "csv":
        found = spark.read.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    for header, name in (headers or {}).items():
        if header in found.columns and name not in found.columns:
            found = found.withColumnRenamed(header, name)
    present = set(found.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of a data folder by name, with its declared schema."""
    declared = {
        "payments": schemas.RAW_PAYMENTS,
        "forecast_snapshots": schemas.FORECAST_SNAPSHOTS,
        "model_scores": schemas.MODEL_SCORES,
        "channel_routes": schemas.CHANNEL_ROUTES,
        "route_providers": schemas.ROUTE_PROVIDERS,
        "routes": schemas.ROUTES,
        "label_noise": schemas.LABEL_NOISE,
    }[name]
    headers = {h: c for c, h in schemas.FORECAST_HEADERS} if name == "forecast_snapshots" else None
    return read_declared(spark, table_path(data_dir, name), declared, headers=headers)


#: Text tables keep padding, and tell empty text (quoted) from null.
TEXT_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Line breaks inside a value are written as in a URL, so that Spark can still split the files.
ENCODED = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))


def _texts(df: DataFrame, changes: list[tuple[str, str]]) -> DataFrame:
    """Replace in all text columns, one pair after the other."""
    def changed(name: str) -> Column:
        column = F.col(f"`{name}`")
        for old, new in changes:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column.alias(name)

    return df.select(*[changed(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Write a text table with a header row; large tables that only jobs read are best compressed (gzip)."""
    _texts(df, list(ENCODED)).write.mode(mode).options(**TEXT_OPTIONS, emptyValue='""', compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table of ``write_csv`` with a declared schema (no inference)."""
    rows = spark.read.schema(schema).options(**TEXT_OPTIONS, emptyValue="", enforceSchema=False).csv(path)
    return _texts(rows, [(new, old) for old, new in reversed(ENCODED)])
