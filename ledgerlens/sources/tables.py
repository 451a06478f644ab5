"""Load the six portfolio tables with declared schemas.

Tables are read lazily, so a job only scans the tables and columns its plan
uses; filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table stored as ``{path}/{name}.{fmt}`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(f"{path.rstrip('/')}/{name}.{fmt}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """The portfolio tables of one data set, loaded on first use."""

    spark: SparkSession
    path: str | None = None
    fmt: str = "parquet"
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"table {name} was not supplied")
            self.frames[name] = read_table(self.spark, self.path, name, self.fmt)
        return self.frames[name]

    @property
    def transactions(self) -> DataFrame:
        return self.get("asset_transactions")

    @property
    def asset_ids(self) -> DataFrame:
        return self.get("asset_ids")

    @property
    def asset_info(self) -> DataFrame:
        return self.get("asset_info")

    @property
    def asset_owner(self) -> DataFrame:
        return self.get("asset_owner")

    @property
    def quotes(self) -> DataFrame:
        return self.get("quotes")

    @property
    def fx_rates(self) -> DataFrame:
        return self.get("fx_rates")


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Tables stored under ``path``, one file or folder per table."""
    return Tables(spark, path, fmt)


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables built from DataFrames the caller already has, cast to the declared schemas."""
    cast = {}
    for name, df in frames.items():
        schema = TABLE_SCHEMAS[name]
        cast[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Tables(spark, None, "parquet", cast)
