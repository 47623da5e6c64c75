"""Session settings and the shared work folder.

Every job in this package runs on a caller's SparkSession. ``configure`` applies the
settings the jobs rely on (UTC session zone, adaptive query execution with skew
handling) without touching anything the caller already set. ``work_dir`` names the
shared folder where streaming outputs, checkpoints and lineage cuts are written: the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume. Applied only where the session has no value yet.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply DEFAULTS where unset. The session time zone is always set to UTC: ISO
    stamps, calendar days, hours and window bounds are defined in UTC, and another zone
    would shift them."""
    for key, value in DEFAULTS.items():
        current = spark.conf.get(key, None)
        if current is None or current == "":
            spark.conf.set(key, value)
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = _configured_root(spark)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: streaming jobs need a shared folder "
            "for their checkpoints and outputs"
        )
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "feedstats", job, uuid.uuid4().hex)


def staged(df: DataFrame, job: str, compression: str | None = None, **options: str | int) -> DataFrame:
    """Write ``df`` once to a fresh folder of ``work_dir`` and return the written table.
    ``compression`` names a Parquet codec in place of the session's; ``options`` are further
    ones of the writer.

    This cuts the lineage: a lost executor costs a re-read, not a re-run of everything
    before it, and row numbers or partition ids stay the same for every reader."""
    path = work_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when the session has none."""
    root = _configured_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = _configured_root(spark)
    return root


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None
