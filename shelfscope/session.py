"""Session helpers: building a session, the shared scratch folder, lineage cuts and bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app_name: str = "shelfscope", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on, the web UI off and UTC time, as the jobs expect."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # The other case mapping builds a table of all characters first, which can take most of a minute.
        .config("spark.sql.icu.caseMappings.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every executor can
    reach. Only when the session leaves it unset (a local run or a test) is a private folder
    made and registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shelfscope-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared scratch folder that no other run uses."""
    return f"{scratch_dir(spark).rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared scratch folder and read it back.

    Later stages, and retries after a lost executor, start from the written table instead of
    recomputing the plan. Unlike ``Dataset.checkpoint`` on an uncached plan, the input is
    computed only once.
    """
    path = f"{scratch_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Beyond the bound a shuffle join is asked for, since the planner may take a table that grew by ``explode``
    for a small one and send it through the driver. The check reads at most ``max_rows + 1`` rows.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
