"""Session helpers: building a session and locating shared storage for checkpoints and stores."""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "seasoncast.store.dir"


def build_session(app_name: str = "seasoncast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are interpreted in UTC so that date windows and epoch conversions do not
    depend on the machine's zone; adaptive execution re-plans shuffles at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Spark removes a checkpoint's files once no table refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Raises when none is configured: intermediate tables must live on storage every
    executor can reach, never on a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding what is kept of the tables under ``source_dir``, whatever state they are in.

    ``seasoncast.store.dir`` names it explicitly; otherwise it lives in the checkpoint
    folder, one store per source so that stores of different inputs never mix.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    base = explicit.rstrip("/") if explicit else checkpoint_dir(spark) + "/seasoncast-store"
    return f"{base}/{_digest(source_dir.rstrip('/'))}"


def season_store(spark: SparkSession, source_dir: str) -> str:
    """Folder of the cleaned seasons built from the tables under ``source_dir`` as they are now.

    Names, sizes and times of the tables are part of its name, so seasons built from
    tables that have since been replaced are not read again.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    tables = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    state = sorted(f"{t.getPath().getName()} {t.getLen()} {t.getModificationTime()}" for t in tables)
    return f"{store_root(spark, source_dir)}/{_digest(chr(10).join(state))}"


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages restart from it, not from the source.

    The shuffle files that led to it are removed at once; otherwise they would stay until the
    driver's garbage collection, and a job of many steps would keep those of all.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        # The setting holds for frames made under it.
        return df.select("*").checkpoint(eager=True)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new folder as Parquet and read back, until the block ends.

    For whole tables that are needed once more: compressed columns take a fraction of a
    checkpoint's room, and the folder is removed at once.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_held = {"lock": threading.Lock()}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A Spark SQL setting for the length of a block.

    Blocks of several threads may overlap; the session's own value returns with the last one.
    """
    with _held["lock"]:
        users, before = _held.get((id(spark), name)) or (0, spark.conf.get(name, None))
        _held[id(spark), name] = users + 1, before
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _held["lock"]:
            users, before = _held.pop((id(spark), name))
            if users > 1:
                _held[id(spark), name] = users - 1, before
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


def wide_plans(spark: SparkSession):
    """Run plans with very many columns as compiled code: the JVM only interprets methods beyond
    8,000 bytes, and with this limit Spark divides its generated code instead."""
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")
