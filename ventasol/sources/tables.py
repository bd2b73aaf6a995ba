"""Typed access to the input tables.

Every table is read with an explicit schema (never inferred), so a job fails early when a file does not
match. Measures pass through ``null_nan`` so that a NaN in a file behaves like a missing value, as the
aggregates downstream expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_ENTRY = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "regions": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
    ]),
    "plants": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("selected", T.BooleanType()),
    ]),
    "plant_map": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("kwid", T.LongType()),
        T.StructField("shapetype", T.StringType()),
        T.StructField("regid", T.LongType()),
        T.StructField("tech_abb", T.StringType()),
    ]),
    "zone_links": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("kwid", T.LongType()),
        T.StructField("kwid_shape_a", T.LongType()),
        T.StructField("kwid_shape_b", T.LongType()),
        T.StructField("source_zones", T.ArrayType(T.StringType())),
        T.StructField("zones", T.ArrayType(ZONE_ENTRY)),
    ]),
    "curve_points": T.StructType([
        T.StructField("tech", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("b_text", T.StringType()),
        T.StructField("a_text", T.StringType()),
    ]),
    "low_cut": T.StructType([
        T.StructField("variant_id", T.IntegerType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("low_cut", T.DoubleType()),
    ]),
    "actuals": T.StructType([
        T.StructField("sheet", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "cf_cells": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("day", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "region_results": T.StructType([
        T.StructField("scenario", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("variant_id", T.IntegerType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("markup", T.DoubleType()),
        T.StructField("start_cost", T.DoubleType()),
    ]),
    "plant_results": T.StructType([
        T.StructField("scenario", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("variant_id", T.IntegerType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("var_cost", T.DoubleType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("dispatch", T.DoubleType()),
    ]),
    "model_inputs": T.StructType([
        T.StructField("version", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("variant_id", T.IntegerType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("unavailability", T.DoubleType()),
        T.StructField("rid", T.StringType()),
    ]),
}

# Measures whose NaN is read as a missing value.
_MEASURES = {
    "low_cut": ["low_cut"],
    "actuals": ["value"],
    "region_results": ["price", "markup", "start_cost"],
    "plant_results": ["var_cost", "capacity", "dispatch"],
    "model_inputs": ["unavailability"],
}


def null_nan(col: str) -> F.Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = F.col(col)
    return F.when(~F.isnan(c), c).alias(col)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_location(data_dir, name))
    measures = _MEASURES.get(name)
    if measures:
        df = df.select(*[null_nan(c) if c in measures else F.col(c) for c in df.columns])
    return df


class Tables:
    """Lazy accessor for the tables of one input folder: ``Tables(spark, path).region_results``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def as_stored(self, name: str) -> DataFrame:
        """A table with the columns and header names that its file really has, for checks of either."""
        return self.spark.read.parquet(table_location(self.data_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
