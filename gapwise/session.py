"""Session settings and the shared work folder.

Written tables (staging, fact table, snapshots, stream state) live in a warehouse folder. When a job is
not given one, it uses a folder under the shared directory named by ``spark.checkpoint.dir``, which on a
cluster is a distributed file system every executor can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution coalesces small shuffles and splits skewed join
# partitions at run time; UTC keeps the run-date text stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs are tuned for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context); fails when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the job a warehouse path or set the shared folder"
        )
    return root.rstrip("/")


def _located(spark: SparkSession, path: str):
    """The file system that a path names, whichever it is, and the path in it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder."""
    files, found = _located(spark, path)
    return files.exists(found)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    files, found = _located(spark, path)
    files.delete(found, True)


def last_note(spark: SparkSession, folder: str) -> str | None:
    """The text of the file in a folder whose name sorts last, or None; hidden files don't count."""
    files, found = _located(spark, folder)
    names = [s.getPath().getName() for s in files.listStatus(found)] if files.exists(found) else []
    last = max((n for n in names if n[0] not in "._"), default=None)
    if last is None:
        return None
    stream = files.open(_located(spark, f"{folder}/{last}")[1])
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small text file; it gets its name only when it is complete."""
    files, hidden = _located(spark, f"{folder}/.{name}")
    stream = files.create(hidden)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(hidden, _located(spark, f"{folder}/{name}")[1]):
        raise OSError(f"can't write {folder}/{name}")


def default_warehouse(spark: SparkSession, input_folder: str) -> str:
    """A warehouse folder for tables built from ``input_folder``, stable across reruns.

    The same input always maps to the same folder, so a rerun after a stop overwrites its own tables
    and resumes its own stream checkpoints instead of starting a second copy.
    """
    digest = hashlib.sha1(input_folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/gapwise-warehouse/{digest}"
