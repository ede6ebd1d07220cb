"""Open the file system behind a Spark-style path from Python tasks."""

from __future__ import annotations


def arrow_fs(path: str):
    """``(filesystem, path)`` for a path as Spark writes it.

    ``file:/x``, ``file:///x`` and plain paths map to the local file system;
    other schemes (``hdfs://``, ``s3://``, ...) go through pyarrow's URI support.
    """
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def create_new(spark, path: str) -> bool:
    """Create the empty file ``path`` unless it exists; of several callers at once, one gets True."""
    from pyarrow.fs import LocalFileSystem

    fs, name = arrow_fs(path)
    fs.create_dir(name.rsplit("/", 1)[0], recursive=True)
    try:
        if isinstance(fs, LocalFileSystem):
            open(name, "x").close()
        else:  # Hadoop's file systems refuse to create a file that exists
            jvm = spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False).close()
    except FileExistsError:
        return False
    except Exception as error:
        if "FileAlreadyExists" in str(error):
            return False
        raise
    return True
