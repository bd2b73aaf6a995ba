"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that every job relies on; they are applied when a session is built by this package and can be
# applied to an existing session with ``tune``.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WORKSPACE_CONF = "ventasol.workspace"


def build_session(master: str = "local[*]", app_name: str = "ventasol", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the package defaults; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Small inputs are split across all cores; large files are split by maxPartitionBytes as usual.
    conf["spark.sql.files.openCostInBytes"] = str(256 * 1024)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def recommended_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict:
    """Sizing for a cluster run over ``input_bytes`` of input on ``total_cores`` executor cores.

    The initial shuffle partition count aims at ``target_partition_bytes`` of input per partition, with at
    least two and at most 25 waves of tasks (more partitions only add shuffle bookkeeping; a shuffle moves
    only the projected columns, so real partitions stay near the target). Adaptive execution coalesces
    small partitions and splits skewed ones from there. Scan splits match the same size so a task's input
    fits executor memory with room for sorting.
    """
    partitions = min(25 * total_cores, max(2 * total_cores, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(target_partition_bytes // 8),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``ventasol.workspace`` or ``spark.checkpoint.dir``. Only a local session without
    either gets a fresh folder of its own, because a cluster needs a folder that every executor sees.
    """
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            _ensure_checkpoint_dir(spark, value)
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        root = current.rstrip("/").rsplit("/", 1)[0]
        spark.conf.set(WORKSPACE_CONF, root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ventasol-")
    spark.conf.set(WORKSPACE_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def _ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = norm.rstrip("/").rsplit("/", 1)[-1]
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    """Stable location of a table a job keeps across runs (reloads replace its partitions)."""
    return f"{checkpoint_root(spark)}/tables/{dataset_tag(data_dir)}/{job}/{name}"


def input_state(spark: SparkSession, *paths: str) -> str:
    """Short name of what the files under ``paths`` hold now: it changes with their names, sizes or modification times.

    Jobs that resume or accumulate keep their tables under it, so that a changed input starts afresh and only an
    interrupted run over the same files goes on.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    n, total = files.agg(F.count(F.lit(1)), F.sum("h")).first()
    return hashlib.sha1(f"{n}:{total}".encode()).hexdigest()[:12]


def run_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Fresh folder for the reports of one run of a job; earlier runs are left untouched."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/runs/{dataset_tag(data_dir)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder (reliable, survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
