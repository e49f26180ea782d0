"""Where jobs keep their tables, checkpoints and snapshots.

Jobs store under the session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
a shared file system every executor can reach. A local session without one gets a fresh
temporary folder; a cluster session without one is refused rather than writing to a
machine-local path. File-system calls go through Hadoop's ``FileSystem`` so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary one for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs to store their tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="litlake-"))
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For inputs that a plan consumes in several branches: without it each branch would rescan and
    re-reduce the sources, and the lineage a lost executor must replay would include them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/litlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it from there.

    Takes less disk than ``materialize`` and lets each reader take only the columns it uses, but
    does not keep the partitioning.
    """
    path = new_workspace(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (replacing it) through Hadoop's file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content, or None when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


TABLE_PROPERTIES_FILE = "_table.json"


def describe_table(spark: SparkSession, root: str, description: str, tier: str) -> None:
    """Record a table's description and tier beside its data (Parquet readers skip the file)."""
    import json

    write_text(spark, f"{root.rstrip('/')}/{TABLE_PROPERTIES_FILE}", json.dumps({"description": description, "tier": tier}))


def table_properties(spark: SparkSession, root: str) -> dict:
    """A table's recorded description and tier ({} when none was recorded)."""
    import json

    text = read_text(spark, f"{root.rstrip('/')}/{TABLE_PROPERTIES_FILE}")
    return json.loads(text) if text else {}


class SnapshotTable:
    """A Parquet table replaced by writing whole new versions beside the old ones.

    Version ``n`` lives in ``<root>/v=<n>``; it counts once Spark's commit has written its
    ``_SUCCESS`` marker, so a crashed write is never read. Readers take the newest committed
    version. Writing a version named after a stream's batch id makes a replayed batch overwrite
    its own half-written output instead of adding a second copy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self) -> int | None:
        """The newest committed version: folders are checked from the newest down."""
        names = sorted((n for n in list_dirs(self.spark, self.root) if n.startswith("v=")), reverse=True)
        for name in names:
            if exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return int(name[2:])
        return None

    def read(self) -> DataFrame | None:
        version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (default: one past the newest) and return its number."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(version))
        return version
