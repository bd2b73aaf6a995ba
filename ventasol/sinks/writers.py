"""Writers: partitioned Parquet tables, per-scenario CSV exports and wide report files."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Partitions that a writing task keeps files open for.
OPEN_FILES = 64
# Planned writes would sort every task's rows by partition before the first one is written.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES, "spark.sql.optimizer.plannedWrite.enabled": "false"}


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a Parquet table partitioned by ``partition_by``, replacing only the partitions written.

    There is no shuffle by the partition columns: a scenario-year can hold a large share of all rows, and
    clustering it into one task would make that task write it alone. Each task writes its own rows as they come,
    with a file open for each of up to OPEN_FILES partitions, so it holds no more than the files' unwritten pages.
    Only the rows of a task that meets more partitions are sorted by partition from there on.
    """
    conf = df.sparkSession.conf
    for key, value in UNSORTED_WRITES.items():
        conf.set(key, value)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_back(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this package wrote, with its known schema (partition values keep their types).

    A table that was never written (no rows so far) reads as an empty DataFrame.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a report table to a fresh location (fails rather than replacing an existing folder)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write headed CSV; NULL is written as an empty field."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists").option("header", True).option("nullValue", "")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def plain_decimal(col: str, scale: int = 4, precision: int = 20) -> F.Column:
    """A double as a fixed-point decimal, so CSV shows ``0.0001`` rather than ``1.0E-4``."""
    return F.col(col).cast(T.DecimalType(precision, scale))


def write_model_input(rows: DataFrame, path: str) -> None:
    """One headed CSV per scenario (``scenario=<label>/``) in the market model's five-column layout.

    A scenario's model input is bounded by plants x hours, so each scenario is written by one task, which
    yields one file; rows are ordered by KWID then PKTNR, REVNV is a plain decimal and RID is empty.
    """
    out = (rows.select("scenario", "VARID", "KWID", "PKTNR", plain_decimal("REVNV").alias("REVNV"), "RID")
           .repartition("scenario")
           .sortWithinPartitions("scenario", "KWID", "PKTNR"))
    write_csv(out, path, partition_by=["scenario"])


def natural_key(label: str):
    """Sort key that orders ``WS2`` before ``WS10``."""
    return [int(t) if t.isdigit() else t for t in re.split(r"([0-9]+)", label)]


def write_wide_matrix(long: DataFrame, path: str, by: str, row: str, column: str, value: str,
                      labels: list[str], scale: int = 4) -> None:
    """Pivot ``column`` labels into columns (in the given order) and write one CSV folder per ``by`` value."""
    wide = long.groupBy(by, row).pivot(column, labels).agg(F.first(value))
    out = wide.select(by, row, *[F.col(f"`{c}`").cast(T.DecimalType(20, scale)).alias(c) for c in labels])
    write_csv(out.repartition(by).sortWithinPartitions(by, row), path, partition_by=[by])


def write_concurrently(*writes, max_parallel: int = 4) -> None:
    """Run independent writes (callables) as concurrent Spark jobs and wait for all of them.

    Each write is its own job; submitting them together lets the scheduler fill idle executors with
    tasks of the other outputs. The first failure is raised after all writes have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
