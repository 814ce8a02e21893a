"""A real directory tree as a file store.

``list_directory`` lists folders on the executors, one class folder a task's
unit of work, and returns every file, also empty, hidden and underscored ones.
The watched stream lists the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samebytes.session import materialize
from samebytes.streaming.state import files_of_shared_size


def check_root(spark: SparkSession, root: str) -> None:
    """Fail unless ``root`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        raise FileNotFoundError(f"dataset root is not a folder: {root}")


def _as_store(raw: DataFrame, with_content: bool) -> DataFrame:
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    cols = [path.alias("path"), F.col("modificationTime").alias("modification_time"),
            F.col("length")]
    cols.append(F.col("content") if with_content else F.lit(None).cast("binary").alias("content"))
    return raw.select(*cols)


LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, is_folder boolean"


def local_root(root: str) -> str:
    """The path of a folder on a mount that driver and executors share; accepts ``file:`` URIs."""
    from urllib.parse import unquote, urlsplit
    if root.startswith("file:"):
        return unquote(urlsplit(root).path)
    if "://" in root:
        raise ValueError(f"only folders on a shared mount can be listed: {root}")
    return root


def _entries(folders: DataFrame) -> DataFrame:
    """Files and folders directly inside each folder of ``folders`` (path). A folder that
    the executors can't list fails the job."""
    def entries_of_folders(batches):
        import os
        from itertools import batched

        import pyarrow as pa

        names = ["path", "modification_time", "length", "is_folder"]
        kinds = [pa.string(), pa.timestamp("us", tz="UTC"), pa.int64(), pa.bool_()]
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                with os.scandir(folder) as found:
                    for part in batched(found, 10_000):
                        rows = [(e.path, e.stat(), e.is_dir()) for e in part if e.is_dir() or e.is_file()]
                        columns = [[r[0] for r in rows], [r[1].st_mtime_ns // 1000 for r in rows],
                                   [r[1].st_size for r in rows], [r[2] for r in rows]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return folders.select("path").mapInArrow(entries_of_folders, LISTING_SCHEMA)


def list_directory(spark: SparkSession, root: str) -> DataFrame:
    """path, modification_time and length of the files in the class folders of ``root``
    and in ``root`` itself, with a null content column as in the store schema."""
    root = local_root(root)
    check_root(spark, f"file://{root}")
    top = materialize(_entries(spark.createDataFrame([(root,)], "path string")))
    folders = top.where("is_folder").repartition("path")
    files = top.where("not is_folder").unionByName(_entries(folders).where("not is_folder"))
    return files.select("path", "modification_time", "length", F.lit(None).cast("binary").alias("content"))


def scan_directory(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """The files below ``root`` in the store schema, paths without the ``file:`` scheme."""
    check_root(spark, root)
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    return _as_store(raw, with_content)


def watch_directory(spark: SparkSession, root: str, quiet_s: float = 0) -> DataFrame:
    """path, length and content_hash of the files in the class folders of ``root`` and in
    ``root`` itself that share their size with another one, as a stream: each file once.
    A file is opened when a second one of its size has arrived, never before.

    Every trigger lists the folders anew, and the stream's state holds the paths already
    seen. A file that cannot be read has a null content_hash. Each file is taken in as it is
    when first listed: where files are written in place, set ``quiet_s``, and a
    file waits until its last write is that many seconds ago.
    """
    root = local_root(root)
    check_root(spark, f"file://{root}")
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    top = _entries(ticks.select(F.lit(root).alias("path")))
    inside = _entries(top.where("is_folder").repartition("path"))
    files = top.unionByName(inside).where("not is_folder")
    if quiet_s:
        files = files.where(F.unix_micros("modification_time") <= F.unix_micros(F.current_timestamp()) - int(quiet_s * 1e6))
    new = files.dropDuplicates(["path"])
    shared = files_of_shared_size(new.select("path", F.col("length").alias("size")))
    return hash_files(shared).select("path", F.col("size").alias("length"), "content_hash")


def file_sizes(paths: DataFrame, mount: str = "/") -> DataFrame:
    """path, size, readable for each of ``paths`` (path), looked up below ``mount`` on the
    executors. Where no file is (a folder is none), size is 0 and readable false; any other
    failure, such as a mount that an executor lacks, fails the job."""
    def sizes_of_files(batches):
        import errno
        import os
        import stat

        import pyarrow as pa

        absent = {errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG}
        for batch in batches:
            if not os.path.isdir(mount):
                raise FileNotFoundError(f"not a folder here: {mount}")
            sizes = []
            for path in batch.column(0).to_pylist():
                found = None
                if "\0" not in path:
                    try:
                        found = os.stat(f"{mount}/{path}")
                    except OSError as error:
                        if error.errno not in absent:
                            raise
                sizes.append(found.st_size if found and stat.S_ISREG(found.st_mode) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s or 0 for s in sizes], pa.int64()), pa.array([s is not None for s in sizes])],
                names=["path", "size", "readable"])

    return paths.select("path").mapInArrow(sizes_of_files, "path string, size bigint, readable boolean")


HASHED_SCHEMA = "path string, size bigint, readable boolean, content_hash string"


def hash_files(files: DataFrame, mount: str = "/") -> DataFrame:
    """SHA-256 of the files named in ``files`` (path, size), read below ``mount`` on the executors.

    The paths must be reachable from every executor (a shared mount). Only
    the rows given are opened, so callers pass just the duplicate candidates.
    The reader is defined inside this function so it is shipped to the
    executors by value and needs nothing but the standard library and
    PyArrow there. Each file is read in 1 MiB pieces, so files of any size are
    hashed without holding them in memory. A file that is missing or may not be
    read gets readable = false and a null digest; any other error, such as a mount
    that fails for a moment, fails the task, so that it is tried again.
    """
    def sha256_of_files(batches):
        import errno
        import hashlib

        import pyarrow as pa

        unreadable = {errno.ENOENT, errno.ENOTDIR, errno.EISDIR, errno.EACCES, errno.EPERM, errno.ENAMETOOLONG}
        for batch in batches:
            digests, readable = [], []
            for path in batch.column("path").to_pylist():
                try:
                    h = hashlib.sha256()
                    with open(f"{mount}/{path}", "rb") as fh:
                        for piece in iter(lambda: fh.read(1 << 20), b""):
                            h.update(piece)
                    digests.append(h.hexdigest())
                    readable.append(True)
                except OSError as error:
                    if error.errno not in unreadable:
                        raise
                    digests.append(None)
                    readable.append(False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("size"), pa.array(readable, pa.bool_()),
                 pa.array(digests, pa.string())],
                names=["path", "size", "readable", "content_hash"])

    return files.select("path", F.col("size").cast("bigint").alias("size")).mapInArrow(
        sha256_of_files, HASHED_SCHEMA)


def write_files(files: DataFrame, folder: str, unfinished: str) -> DataFrame:
    """Write each of ``files`` (path, content) below ``folder`` on the executors; returns their paths.

    A file is written in the folder ``unfinished``, on the same mount, and moved when it is
    complete, so a lost or repeated task leaves no partial file behind in ``folder``.
    """
    def write(batches):
        import os
        import uuid

        import pyarrow as pa

        os.makedirs(unfinished, exist_ok=True)
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                parts = path.as_py().split("/")
                if not {"", ".", ".."}.isdisjoint(parts):
                    raise ValueError(f"not a path below a folder: {path}")
                target, part = os.path.join(folder, *parts), os.path.join(unfinished, uuid.uuid4().hex)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                with open(part, "wb") as file:
                    file.write(content.as_buffer())
                os.replace(part, target)
            yield pa.RecordBatch.from_arrays([batch.column(0)], names=["path"])

    return files.select("path", "content").mapInArrow(write, "path string")
