"""Small file-system helpers over the Hadoop FileSystem API.

They work the same on local disks, HDFS and object stores, because they go
through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def _newest(fs, jpath) -> int:
    """The number of the newest copy of a small text, 0 if there is none."""
    if not fs.exists(jpath.getParent()):
        return 0
    names = [st.getPath().getName() for st in fs.listStatus(jpath.getParent())]
    head = f"{jpath.getName()}."
    return max((int(n[len(head):]) for n in names if n.startswith(head) and n[len(head):].isdigit()), default=0)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text in one step.

    Every text is a new file with the next number behind ``path``, renamed once it is complete. Nothing is deleted, so
    a stop at any point leaves either the old or the new text the newest.
    """
    fs, jpath = _fs_and_path(spark, path)
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    number = _newest(fs, jpath) + 1
    tmp = make(f"{path}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, make(f"{path}.{number:09d}")):
        raise OSError(f"can't publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The newest text written under ``path``, None if there is none."""
    fs, jpath = _fs_and_path(spark, path)
    number = _newest(fs, jpath)
    if not number:
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}.{number:09d}"))
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the data files in a folder; none if it doesn't exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return set()
    return {name for st in fs.listStatus(jpath) if not (name := st.getPath().getName()).startswith(("_", "."))}
