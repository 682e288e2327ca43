"""Session-level helpers: where state tables live and how lineage is cut.

Iterative and streaming jobs keep their state as Parquet tables under the
folder that the session names in ``spark.checkpoint.dir``, so a lost
executor never forces a recomputation from the start of the run.  That
folder must be on storage every executor shares.  When the setting is
absent, a folder inside the session's warehouse (``spark.sql.warehouse.dir``)
is registered in its place; on a cluster, a warehouse on a local path is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CONF = "spark.checkpoint.dir"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def check_shared(master: str, folder: str) -> None:
    """Raise if executors on other machines could not see ``folder``."""
    if not master.startswith("local") and folder.startswith("file:"):
        raise ValueError(f"{folder} may be local to each machine: set {_CONF} to a folder that all executors share")


def state_root(spark: SparkSession) -> str:
    """The shared folder for state tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        check_shared(spark.sparkContext.master, warehouse)
        root = f"{warehouse.rstrip('/')}/threadline-state"
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the state root for one run of a job."""
    return f"{state_root(spark)}/threadline/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    The returned frame's lineage starts at the written files, so later
    stages never recompute (or lose) the work that produced it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none.

    Only a missing path, or a folder that an interrupted write left without
    files, counts as no table.  Every other failure is raised, since taking
    it for an empty table would lose what is stored.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a table in the shared state folder.

    Used for small intermediate tables that are both measured and joined,
    so that measuring them does not compute them a second time.  The table
    is written in one job and read back, so its lineage starts at the files.
    """
    return materialize(df, new_run_dir(df.sparkSession, "settled"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and the join shuffles
    both sides.  ``df`` should be settled (see :func:`settle`), since it is
    counted here and read again by the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@contextmanager
def rows_per_batch(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs that run inside send Python workers at most ``most`` rows at a time.

    A batch is held by the executor and by its worker at once, so with long
    texts its size decides how much memory both take.
    """
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, min(int(before), most) if int(before) > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)
