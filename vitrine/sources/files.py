"""Small helpers over the cluster file system (Hadoop FileSystem API through the session)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and change times of all files at ``path``: equal states mean equal content."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, or None."""
    done = [v for v in list_dirs(spark, path) if v.startswith("v") and path_exists(spark, f"{path}/{v}/_SUCCESS")]
    return f"{path}/{done[-1]}" if done else None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return the version's folder.

    Nothing is removed: a write that was stopped leaves an incomplete version,
    which readers of ``latest_version`` pass over and the next write leaves behind.
    """
    versions = [v for v in list_dirs(df.sparkSession, path) if v.startswith("v")]
    target = f"{path.rstrip('/')}/v{int(versions[-1][1:]) + 1 if versions else 1:06d}"
    df.write.parquet(target)
    return target


def _marker(path: str) -> str:
    """File beside a folder that says the library writes it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.written_by_vitrine"


def claim_folder(spark: SparkSession, path: str) -> None:
    """Take a folder for writing: it must be absent or have been claimed before.

    Replacing a folder deletes its old files, and a folder without the marker
    holds someone else's data. The marker is placed before anything is written,
    so a write that was stopped half-way can be started again.
    """
    marker = _marker(path)
    if path_exists(spark, marker):
        return
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to replace {path}: it was not written by this library")
    fs, p = _fs(spark, marker)
    fs.create(p, True).close()
