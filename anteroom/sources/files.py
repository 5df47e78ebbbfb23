"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, making it independent of the working folder and default file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def has_fewer_row_groups(spark: SparkSession, path: str, threshold: float) -> bool:
    """Return whether the path is a single Parquet file with fewer than ``threshold`` row groups."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.getFileStatus(hadoop_path).isFile():
        return False
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        fs.getConf(), hadoop_path
    )
    try:
        return reader.getRowGroups().size() < threshold
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small UTF-8 file atomically. See ``write_bytes``."""
    write_bytes(spark, path, text.encode(), replace=replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file atomically, so readers never see a partial write.

    Raises ``FileExistsError`` if the file already exists and ``replace`` is not set.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid4().hex}")
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    file_context.rename(temp_path, hadoop_path, options)


class UniqueFolder:
    """A new, uniquely named folder under ``parent``. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "anteroom"):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._target)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)


class TemporaryFolder(UniqueFolder):
    """A unique folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._system.deleteOnExit(self._target)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
