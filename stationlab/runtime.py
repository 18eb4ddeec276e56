"""Session-level helpers: table loading, output and checkpoint folders,
size-checked broadcasts and bounded collects.

Nothing here writes to a machine-local temporary folder. Outputs go under
``spark.stationlab.outputDir`` when it is set, else under the cluster's shared
``spark.checkpoint.dir``; a session with neither is refused.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("stationlab")

OUTPUT_DIR_CONF = "spark.stationlab.outputDir"

# Lookup tables (aliases, coordinates, compass points, zones) are tiny; a
# broadcast is only taken when a count proves the side is below this bound.
DEFAULT_BROADCAST_ROWS = 200_000

# Stored bytes that a task takes at once when it keeps the rows it reads in memory.
PART_BYTES = 16 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/stationlab-output"


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when it has fewer
    than half as many partitions (a small file scans as a few tasks).

    Spark splits any larger table into about as many parts as there are cores, or
    more. With one or two parts short of that, moving every row would cost more
    than it gains, and each task would read a share that grows with the table.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if 2 * df.rdd.getNumPartitions() < target else df


def stored_in_parts(df: DataFrame, name: str, part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` like :func:`cut_lineage`; returns the table twice, the second time read in parts of ``part_bytes``.

    The second one is for jobs that cache what they read. Rows take many times their
    stored size in memory, so Spark's usual parts make large blocks there, and larger
    ones for a larger table. The size of parts is a setting of the session; a session
    of its own keeps it from other reads.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stationlab-tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("parquet.block.size", part_bytes).parquet(path)
    fine = spark.newSession()
    fine.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    return spark.read.parquet(path), fine.read.parquet(path)


def cut_lineage(df: DataFrame, name: str = "table", scan: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Long plans (enrich -> split -> scale -> impute -> fit) are cut here, so a
    lost executor recomputes from this table, not from the raw feed; being
    columnar, later stages read only the columns they use. ``scan`` says that
    ``df`` reads files without a shuffle, so that its partitions can be counted
    without running anything; few of them are then spread over the cluster.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stationlab-tables/{name}-{uuid.uuid4().hex}"
    (spread(df) if scan else df).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def bounded_rows(df: DataFrame, max_rows: int) -> int:
    """Rows in ``df``, counted up to ``max_rows + 1``."""
    return df.limit(max_rows + 1).count()


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only when a count shows it holds at most ``max_rows``.

    ``bound_by`` is a table whose row count bounds ``df``'s (for instance a
    lookup keyed by a unique column of it); counting it instead keeps ``df``
    lazy. Above the bound the plain DataFrame is returned and the join falls
    back to a shuffle join (or to AQE's runtime broadcast, which measures real
    sizes).
    """
    counted = df if bound_by is None else bound_by
    return F.broadcast(df) if bounded_rows(counted, max_rows) <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small result (a vocabulary, a lookup, fitted statistics).

    Raises instead of pulling an unexpectedly large table onto the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
