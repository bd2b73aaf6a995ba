"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) of a side that ``small_side`` hints for broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of a DataFrame's plan, without running a job."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT, bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is within ``limit``.

    ``bounded_by`` names the dimension table whose rows bound ``df``'s (for a side derived from it by
    joins or aggregates, whose own estimate Spark inflates); its estimate is checked instead. Beyond the
    limit (or without an estimate) the DataFrame is returned unchanged, so the planner falls back to a
    shuffled join.
    """
    size = estimated_bytes(bounded_by if bounded_by is not None else df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


# Largest row count of a materialised side that ``few_rows`` broadcasts.
BROADCAST_ROWS = 1_000_000


def few_rows(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and broadcast it when it has at most ``max_rows``.

    For sides derived from fact tables (such as the list of distinct source files), whose size the
    optimizer cannot bound in advance: the row count is measured, and a larger side is returned
    unmarked so that the planner uses a shuffled join instead.
    """
    from ventasol.session import cut_lineage

    materialised = cut_lineage(df)
    return F.broadcast(materialised) if materialised.count() <= max_rows else materialised
