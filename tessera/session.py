"""Session helpers: where jobs write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode (tests, laptops) a fresh folder is created and
    set; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job under the shared root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file in a data folder is added, removed or rewritten; reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime") % 1_000_000_007)).first())


_MEMO: dict[tuple, object] = {}


def remember(spark: SparkSession, key: tuple, build):
    """Call ``build`` once per application and state of its input.

    ``key`` is a name, the input folder and any parameters.
    """
    full_key = (spark.sparkContext.applicationId, input_version(spark, key[1]), *key)
    if full_key not in _MEMO:
        _MEMO[full_key] = build()
    return _MEMO[full_key]


def reuse(spark: SparkSession, key: tuple, build) -> DataFrame:
    """Build a table once, as ``remember`` does, and keep it in the shared folder.

    Used for intermediate tables that several jobs of one application share, such as current ratings.  They are written as
    Parquet, which takes far less room than a checkpoint and lets jobs read only the columns that they need.
    """

    def stored() -> DataFrame:
        path = job_dir(spark, "shared_tables")
        build().write.parquet(path)
        return spark.read.parquet(path)

    return remember(spark, key, stored)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (Arrow batches, grouped pandas)
    need the package there.  When the shared folder is on a local or mounted
    file system, a zip of the package is written there and added with
    ``addPyFile``; on other file systems the package is expected to be
    installed on the executors (for example with ``--py-files``).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(root, "tessera", "package", uuid.uuid4().hex)
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "tessera.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
