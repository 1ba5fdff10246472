"""Spark session helpers and the shared working folder.

Jobs that write tables, stream checkpoints or models put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local-mode session without it uses a folder under the
machine's temporary directory, which later runs find again.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

VERSION = "0.2"
CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}



def _code_tag() -> str:
    """A hash of the library's source, so saved work is never reused across versions."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode() + fh.read())
    digest.update(VERSION.encode())  # all there is when the package is read from an archive
    return digest.hexdigest()[:12]


CODE_TAG = _code_tag()


def build_session(app_name: str = "riskframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, models and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset, a local-mode session
    uses a folder under the machine's temporary directory; a cluster session
    must name shared storage itself, so that work survives lost executors.
    Saved work lives below a tag of the library version, so a rerun resumes
    from it and a changed library never reads another version's output.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can read")
        path = os.path.join(tempfile.gettempdir(), "riskframe-work")
    path = path.rstrip("/") + "/" + CODE_TAG
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the working folder."""
    return "/".join([work_dir(spark), *parts])


def data_tag(spark: SparkSession, path: str) -> str:
    """A hash of the names, sizes and modification times of all files below a path, so
    that saved work is made anew once its input has changed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]
