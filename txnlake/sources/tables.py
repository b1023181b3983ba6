"""Table reads and writes by location.

Tables are addressed by any Hadoop URI.  ``fmt`` defaults to Parquet and
accepts any installed format, such as ``delta``.  A folder of tables stores
each table as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"

# Folders of a table that has been replaced: its versions, and a file for each complete one.
VERSIONS, COMMITS = "_versions", "_commits"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(table_path(folder, name))


def bronze_scan(
    spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, earlier: str | None = None
) -> DataFrame:
    """The whole current Bronze table as a batch, every row and column unchanged.

    ``earlier`` adds a folder of rows landed before the table began.

    Folders written by the streaming file sink are read through their commit
    log, so only committed micro-batches are visible.
    """
    rows = spark.read.format(fmt).load(path)
    return rows if earlier is None else spark.read.format(fmt).load(earlier).unionByName(rows)


def holds_foreign_rows(spark: SparkSession, path: str) -> bool:
    """Whether a file table has data files but no commit log of a streaming sink."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return False
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return "_spark_metadata" not in names and any(not name.startswith(("_", ".")) for name in names)


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and its handle there."""
    handle = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return handle.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), handle


def is_folder(spark: SparkSession, path: str) -> bool:
    files, entry = _folder(spark, path)
    return files.exists(entry) and files.getFileStatus(entry).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    files, folder = _folder(spark, path)
    files.mkdirs(folder)


def _commits(spark: SparkSession, path: str) -> list[str]:
    """The names of the table's commits, oldest first."""
    files, folder = _folder(spark, f"{path.rstrip('/')}/{COMMITS}")
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else []


def _version(path: str, commit: str) -> str:
    return f"{path.rstrip('/')}/{VERSIONS}/{commit.split('-')[1]}"


def load_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The table at ``path``: its last complete version, or the folder's own rows if it was never replaced.

    The DataFrame stays on the version that was current when it was made.
    """
    commits = _commits(spark, path) if fmt != "delta" else []
    return spark.read.format(fmt).load(_version(path, commits[-1]) if commits else path)


def table_exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Whether a complete table is at ``path``."""
    if fmt != "delta" and _commits(spark, path):
        return True
    files, folder = _folder(spark, path)
    log = "_delta_log" if fmt == "delta" else "_SUCCESS"
    return files.exists(folder) and any(entry.getPath().getName() == log for entry in files.listStatus(folder))


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace both the data and the schema of the table at ``path``, all at once.

    Delta tables do so themselves.  Others are written to a version folder
    of their own, and an empty file named like it then makes it the current
    one.  Until that file exists, readers (:func:`load_table`) find the old
    table, also when a write breaks off.  ``df`` may read the table it
    replaces.  Old versions stay, for readers that still use them; folders
    under ``_versions`` other than the last may be removed at any time
    after that.
    """
    if fmt == "delta":
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)
        return
    spark, name = df.sparkSession, uuid.uuid4().hex
    df.write.format(fmt).save(_version(path, f"-{name}"))
    number = max((int(commit.split("-")[0]) for commit in _commits(spark, path)), default=0) + 1
    files, commit = _folder(spark, f"{path.rstrip('/')}/{COMMITS}/{number:010d}-{name}")
    files.create(commit, False).close()
