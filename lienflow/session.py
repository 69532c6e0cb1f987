"""Spark session settings and the shared work folder.

Jobs that store outputs (results, errors, tracker versions, stream checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that folder must be on shared storage; a local session without one gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job of this library, whatever the cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches to Python are capped by bytes as well as rows, so a batch of decoded
    # pages (megabytes each) stays small while batches of small rows stay long.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Streaming state grows with the ids seen, so it is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "lienflow", checkpoint_dir: str | None = None
) -> SparkSession:
    """A single-machine session for tests and timing runs.

    Its shared folder is ``checkpoint_dir``, or a fresh local folder when none is given;
    a cluster session gets ``spark.checkpoint.dir`` from its own configuration instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="lienflow-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session without it is an error, because a machine-local folder would not
    survive the loss of an executor; only a local session falls back to a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="lienflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/lienflow/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as a table in the shared folder and continue from the written copy.

    Used after a Python stage whose output several later joins read: the stage runs once
    instead of once per reader, and the lineage behind it is cut, so a lost executor never
    forces it to run again. A written table is computed once, where an eager reliable
    checkpoint computes its input twice (once to count, once to write).
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
