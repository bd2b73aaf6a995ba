"""Intermediate tables of the operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.session import checkpoint_root

# Places of the bitmap that tells which ids may have a match.
MATCH_BITS = 1 << 26


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and read it back.

    This cuts lineage so that a lost executor costs no recomputation of earlier stages, and gives the planner the
    table's true size. Every call writes a folder of its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_match(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose doc_id may be in ``ids``, and the others, which are surely not in it.

    Every task gets a bitmap of hashed ids, 8 MB at most. So only the first part has to be shuffled for a join with
    ``ids``, however large both are; a few of its rows find no match there.
    """
    place = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND(MATCH_BITS - 1)
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    bitmap = (ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
              .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    names = {name: free_name(df, name) for name in ("word", "bits")}
    marked = df.withColumn(names["word"], word).join(F.broadcast(bitmap.withColumnsRenamed(names)), names["word"], "left")
    found = F.coalesce(F.getbit(names["bits"], bit) == 1, F.lit(False))
    return marked.where(found).select(df.columns), marked.where(~found).select(df.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
