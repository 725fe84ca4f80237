"""Session helpers: building a session, and the shared folders jobs write to.

Jobs never invent machine-local scratch space on a cluster.  Lineage cuts go to
the folder the cluster names in ``spark.checkpoint.dir``; side outputs (exports,
reports, lake zones) go under ``spark.strata.output.root`` or else under the
configured SQL warehouse.  Where a cluster has neither setting, jobs say so
instead of writing to folders that only one machine sees.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.strata.output.root"


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for the jobs of this library.

    Adaptive execution is on so Spark coalesces small shuffle partitions and
    splits skewed join partitions at run time; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # checkpoints cut lineage; remove their files once nothing refers to them
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def _configured(spark: SparkSession, key: str) -> str | None:
    """A setting that somebody made, as opposed to Spark's default for it."""
    return spark.sparkContext.getConf().get(key) or None


def _local_folder(spark: SparkSession, setting: str) -> str:
    """A folder under the warehouse for a session that runs in one process.

    Executors of a cluster would each see another folder there, so a cluster
    without the named setting is refused.
    """
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {setting} to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, from ``spark.checkpoint.dir`` where it is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured(spark, "spark.checkpoint.dir") or _join(
        _local_folder(spark, "spark.checkpoint.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for side outputs: its own setting, else the configured warehouse."""
    return (spark.conf.get(OUTPUT_ROOT_CONF, None)
            or _join(_configured(spark, "spark.sql.warehouse.dir")
                     or _local_folder(spark, OUTPUT_ROOT_CONF), "strata_output"))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`."""
    return _join(output_root(spark), *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root` that no other run uses.

    The last part becomes a folder that holds one folder per run, so results
    returned by an earlier run stay readable.
    """
    return output_path(spark, *parts, f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint, and fixes partition contents for positional numbering.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage like :func:`cut_lineage`, but compressed, with columns that
    later steps can prune and a size by which Spark chooses its joins.
    """
    spark = df.sparkSession
    path = _join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
