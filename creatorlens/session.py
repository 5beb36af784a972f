"""Session settings and the shared work folder.

Jobs that materialise intermediate tables (to cut lineage, or because the
job's output is a written table) write below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a real cluster.
"""

from __future__ import annotations

import contextvars
import hashlib
import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

from creatorlens.sources.sinks import read_once, write_once

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Whether a query deletes its shuffle files at its end instead of when its plan is garbage collected.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a creatorlens session wants; on a cluster these normally come from
# the deployment and are only applied by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "creatorlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  Only when the session names none (a
    local run or a test) is a fresh private folder created and registered."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="creatorlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "creatorlens", job, uuid.uuid4().hex)


#: Folders that ``materialize`` wrote for the innermost ``materialize_result`` under way.
_PASSING: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("passing", default=None)


#: Held while ``materialize`` has changed a setting of the session, as jobs may run side by side.
_CHANGED = threading.Lock()


def materialize(df, name: str):
    """Write ``df`` as Parquet below the session's shared checkpoint folder
    and return the table read back.

    Used where a job reads one intermediate several times: the plan runs
    once, later reads are plain scans, and a lost executor costs a re-read
    rather than a recomputation of the whole lineage.  The shuffle files of the
    write go with it, as nothing reads them again."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    with _CHANGED:
        cleanup = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, cleanup)
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    return spark.read.parquet(path)


def materialize_result(spark, build, name: str):
    """The table that ``build()`` returns, materialised, without its intermediates.

    Tables that ``build`` itself materialised on the way are deleted once the result
    is written, so a long job holds no more storage than its current step needs.
    Nothing but the result may be read afterwards."""
    made: list[str] = []
    outer = _PASSING.set(made)
    try:
        built = build()
        _PASSING.reset(outer)
        outer = None
        return materialize(built, name)
    finally:
        if outer is not None:
            _PASSING.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A version tag of input tables on any storage Spark reads: path, size and
    modification time of every file below them."""
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(conf).listFiles(folder, True)
        while files.hasNext():
            file = files.next()
            parts.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def materialize_versioned(spark, build, name: str, inputs: list[str]):
    """The table ``build()`` computes from ``inputs``, written once per
    version of the inputs and per Spark application below the checkpoint
    folder, and read back by the application's later jobs while the inputs
    are unchanged (like a stored feature table that downstream jobs read
    instead of recomputing)."""
    version = input_version(spark, inputs)
    app = spark.sparkContext.applicationId
    path = os.path.join(checkpoint_root(spark), "creatorlens", "versions", name, app, version)
    done = read_once(spark, path)
    return write_once(build(), path) if done is None else done


_SHIPPED: set[str] = set()


def ship_package(spark) -> None:
    """Make ``creatorlens`` importable in the executors' Python workers.

    The package is zipped once per application and added with
    ``addPyFile`` (what ``--py-files`` does at submit time), so tasks that run
    Python (scoring, attribution) work wherever the driver found the package."""
    import zipfile

    import creatorlens

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(creatorlens.__file__))
    root = checkpoint_root(spark)
    local = root[len("file://"):] if root.startswith("file://") else root
    folder = os.path.join(local, "creatorlens", "py", sc.applicationId) if "://" not in local else tempfile.mkdtemp(
        prefix="creatorlens-py-"
    )
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "creatorlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
