"""Session helpers: the shared folder for checkpoints, stored tables and exported files.

On a cluster the checkpoint folder is named by ``spark.checkpoint.dir`` and lives on
shared storage. Only a local session without one gets a fresh folder of its own.
Tables and files the jobs write go under ``spark.casewise.outputDir`` when set,
else under the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.casewise.outputDir"


def build_session(app_name: str = "casewise", master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A session configured for these jobs: AQE on, UTC dates, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        current = tempfile.mkdtemp(prefix="casewise-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables and exported files, the same one in every session of a cluster."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        session_folder = checkpoint_dir(spark)
        root = os.path.join(spark.conf.get("spark.checkpoint.dir", None) or session_folder, "outputs")
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return os.path.join(root, *parts)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as catalog table ``name`` (replacing any old one) and read it back.

    Each version gets a folder of its own, and the table is pointed at it once it is
    complete, so a failed write leaves the old table as it was. Folders of earlier versions
    stay for jobs that still read them.
    """
    spark = df.sparkSession
    path = output_dir(spark, "tables", name, uuid.uuid4().hex)
    df.write.parquet(path)
    schema = spark.read.parquet(path).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
