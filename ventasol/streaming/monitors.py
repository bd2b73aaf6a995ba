"""Structured Streaming monitors of arriving market-model result files.

Result files land in a folder as Parquet files, one per delivered member. A monitor reads the folder as a
file stream, keeps running aggregates per group in Spark's state store, and after each micro-batch
replaces its result table with the current aggregates. The checkpoint records which files were read,
so a restarted monitor neither skips nor double-counts a file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventasol.sources.tables import SCHEMAS

HOURS_PER_YEAR = 8760


def _arrivals(spark: SparkSession, landing: str, table: str, files_per_batch: int) -> DataFrame:
    """Stream of rows from the landing folder, oldest files first, a few files per micro-batch."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def price_monitor_aggregates(rows: DataFrame) -> DataFrame:
    """Running row count, mean and maximum raw price and latest write time per scenario, region and year."""
    return (rows.where(F.col("hour").between(1, HOURS_PER_YEAR))
            .groupBy("scenario", "region_id", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("mean_price"),
                 F.max("price").alias("max_price"), F.max("written_at").alias("last_written_at")))


def dispatch_totals_aggregates(rows: DataFrame) -> DataFrame:
    """Running row count, dispatched energy and largest capacity per scenario, plant and year."""
    return (rows.where(F.col("hour").between(1, HOURS_PER_YEAR))
            .groupBy("scenario", "plant_id", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("dispatch"), F.lit(0.0)).alias("energy"),
                 F.max("capacity").alias("max_capacity")))


def _run(aggregates: DataFrame, sink: str, checkpoint: str, once: bool) -> None:
    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")
        batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(
            f"{sink}/_committed")

    writer = (aggregates.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(replace_result))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()


def latest_result(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The aggregates written by the latest committed micro-batch (empty before the first one)."""
    try:
        last = spark.read.parquet(f"{sink}/_committed").agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None  # nothing committed yet
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink}/batch={last:012d}")


def stream_price_monitor(spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True,
                         files_per_batch: int = 1) -> DataFrame:
    """Run the price monitor over ``landing`` and return its current result.

    With ``once`` the stream processes every file that has arrived and stops (a scheduled job); without,
    it keeps running and the current result is read with ``latest_result``.
    """
    aggregates = price_monitor_aggregates(_arrivals(spark, landing, "region_results", files_per_batch))
    _run(aggregates, sink, checkpoint, once)
    return latest_result(spark, sink, aggregates.schema)


def stream_dispatch_totals(spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True,
                           files_per_batch: int = 1) -> DataFrame:
    """Run the dispatch-totals monitor over ``landing`` and return its current result."""
    aggregates = dispatch_totals_aggregates(_arrivals(spark, landing, "plant_results", files_per_batch))
    _run(aggregates, sink, checkpoint, once)
    return latest_result(spark, sink, aggregates.schema)


REDELIVERY_SCHEMA = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_hours", T.LongType()),
    T.StructField("n_hours_redelivered", T.LongType()),
    T.StructField("is_rerun", T.BooleanType()),
])

_DELIVERED_STATE = T.StructType([T.StructField("hours", T.ArrayType(T.IntegerType()))])


def _flag_redeliveries(key, frames, state):
    """Per (scenario, year): compare each arriving file's hours with the hours delivered before it.

    The state is the set of hours already delivered for the scenario-year (at most one year of hours),
    so it stays bounded however many files arrive. Files of one micro-batch are taken in write order.
    """
    import numpy as np
    import pandas as pd

    delivered = set(state.get[0]) if state.exists else set()
    batch = pd.concat(list(frames), ignore_index=True)
    out = []
    files = (batch.groupby("member", sort=False)
             .agg(written_at=("written_at", "max"), n_rows=("hour", "size"))
             .reset_index().sort_values(["written_at", "member"]))
    for member, written_at, n_rows in zip(files["member"], files["written_at"], files["n_rows"]):
        hours = set(int(h) for h in batch.loc[batch["member"] == member, "hour"].dropna())
        again = len(hours & delivered)
        out.append((key[0], key[1], member, written_at, int(n_rows), len(hours), again, again > 0))
        delivered |= hours
    state.update((np.array(sorted(delivered), dtype=np.int32).tolist(),))
    yield pd.DataFrame(out, columns=REDELIVERY_SCHEMA.fieldNames())


def redelivery_flags(rows: DataFrame) -> DataFrame:
    """Stateful per-(scenario, year) flags of arriving files that repeat already delivered hours."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    return (rows.select("scenario", "year", "member", "written_at", "hour")
            .groupBy("scenario", "year")
            .applyInPandasWithState(_flag_redeliveries, REDELIVERY_SCHEMA, _DELIVERED_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def stream_rerun_monitor(spark: SparkSession, landing: str, sink: str, checkpoint: str, once: bool = True,
                         files_per_batch: int = 1, table: str = "region_results") -> DataFrame:
    """Flag result files that re-deliver hours of a scenario-year already delivered by earlier files.

    One output row per arrived file: its rows and distinct hours, how many of those hours earlier files
    of the same scenario and year already held, and ``is_rerun`` when any did (a second archive of the
    same year, or a rerun file). Rows are appended per micro-batch; a retried batch replaces its own
    output, and the checkpoint keeps the delivered hours, so a restart neither repeats nor loses a file.
    """
    flags = redelivery_flags(_arrivals(spark, landing, table, files_per_batch))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    writer = (flags.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(append_batch))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    try:
        return spark.read.schema(REDELIVERY_SCHEMA).parquet(f"{sink}/batch=*")
    except AnalysisException as error:  # nothing arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REDELIVERY_SCHEMA)
