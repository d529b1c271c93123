"""Stored layouts and exports.

A store is a folder with one Parquet table per sub-folder.  Tables are range
partitioned and sorted on the columns lookups filter by (pedigree, gene), so
Parquet min/max statistics let a lookup skip most files; there is no folder per
pedigree, which would make far too many small files.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_path(store: str, name: str) -> str:
    return os.path.join(store, name)


# Largest number of rows per written file.  Range partitions hold consecutive key
# ranges, so capped files stay sorted and keep tight min/max statistics.
MAX_ROWS_PER_FILE = 5_000_000

# Of all tables written; files take less room than with Spark's default codec.
COMPRESSION = "zstd"


def write_table(df: DataFrame, store: str, name: str, cluster_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Write one table; ``overwrite`` replaces an earlier run's table of the same name.

    With ``cluster_by`` the rows are range-partitioned and sorted on those columns.
    The number of ranges is ``spark.sql.shuffle.partitions``, which adaptive
    execution coalesces when partitions are small; files are capped at
    :data:`MAX_ROWS_PER_FILE` rows.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    path = table_path(store, name)
    out.write.mode(mode).option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path, compression=COMPRESSION)
    return path


def run_concurrently(actions: dict[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions (such as table writes) from a small thread pool.

    Each action is its own Spark job; running several at once keeps executors busy
    while one job waits on a single-task stage.  The first failure is raised.
    """
    if workers <= 1 or len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


def write_tables(tables: dict[str, DataFrame], store: str, cluster_by: Callable[[str], Sequence[str]],
                 workers: int = 4) -> None:
    """Write several tables under ``store`` concurrently, each clustered by ``cluster_by(name)``."""
    run_concurrently(
        {name: (lambda n=name, d=df: write_table(d, store, n, cluster_by(n))) for name, df in tables.items()},
        workers,
    )


# Names the folder that holds a store's tables, once they have been revised.
POINTER = "_tables_in_force"
REVISED = "revised"


def has_pointer(spark: SparkSession, store: str) -> bool:
    """Whether a finished revision or stream batch has put tables in force."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store, POINTER)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def tables_folder(spark: SparkSession, store: str) -> str:
    """The folder that holds the tables in force: the store itself or its revised copy."""
    if not has_pointer(spark, store):
        return store
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store, POINTER)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    name = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return os.path.join(store, name) if name else store


def is_store(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds loaded tables rather than line tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "vars")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def spare_folder(spark: SparkSession, store: str) -> str:
    """The folder for the next revision of the tables: whichever of the two is not in force."""
    return os.path.join(store, REVISED) if tables_folder(spark, store) == store else store


def put_in_force(spark: SparkSession, store: str, folder: str) -> None:
    """Let readers find the tables in ``folder`` from now on; replacing one small file does it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    written = hadoop.Path(store, f"{POINTER}-{uuid.uuid4().hex[:12]}")
    files = written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = files.create(written)
    stream.write(bytearray("" if folder == store else os.path.basename(folder), "utf-8"))
    stream.close()
    _rename_over(spark, files.makeQualified(written), files.makeQualified(hadoop.Path(store, POINTER)))


def _rename_over(spark: SparkSession, source, target) -> None:
    """Rename a file, replacing any file of that name in the same step."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(source, target, replace)


def read_table(spark: SparkSession, store: str, name: str, required: bool = True) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(tables_folder(spark, store), name))
    except AnalysisException as error:
        if required or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_table(df: DataFrame, store: str, name: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write one table and read it back, so that its many uses do not compute it again."""
    write_table(df, store, name, cluster_by)
    return read_table(df.sparkSession, store, name)


def register_views(spark: SparkSession, store: str, names: Sequence[str]) -> list[str]:
    """Make temporary views of those tables that the store has; returns their names."""
    found = {name: read_table(spark, store, name, required=False) for name in names}
    for name, table in found.items():
        if table is not None:
            table.createOrReplaceTempView(name)
    return [name for name, table in found.items() if table is not None]


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the caller wrote in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _move_only_file(spark: SparkSession, folder: str, path: str) -> None:
    """Give the single data file of a folder written just before its final name; the folder goes."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    files = source.getFileSystem(conf)
    target = files.makeQualified(hadoop.Path(path))
    (part,) = files.globStatus(hadoop.Path(source, "part-*"))
    _rename_over(spark, part.getPath(), target)
    files.delete(source, True)


def write_tsv(df: DataFrame, path: str, order: Sequence[Column] = ()) -> str:
    """Export as one tab-separated file with a header line, unquoted, NULL as empty text.

    The file is written by one task, which also sorts the rows by ``order``; reports
    are filtered candidate lists, a small fraction of the records, and a single file
    needs a single writer anyway, so no range-partitioning pass is spent on them.
    """
    def exported(name: str) -> Column:
        breaks = F.raise_error(F.lit(f"{name} holds a tab or line break, which an unquoted file cannot keep"))
        return F.when(F.col(f"`{name}`").rlike("[\\t\\r\\n]"), breaks).otherwise(F.col(f"`{name}`")).alias(name)

    folder = f"{path}-{uuid.uuid4().hex[:12]}"
    one = df.coalesce(1)
    if order:
        one = one.sortWithinPartitions(*order)
    (
        one.select(*[exported(name) if kind == "string" else F.col(f"`{name}`") for name, kind in one.dtypes])
        .write
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("sep", "\t").option("header", True).option("quote", "")
        .option("nullValue", "").option("emptyValue", "")
        .csv(folder)
    )
    _move_only_file(df.sparkSession, folder, path)
    return path


def row_counts(spark: SparkSession, store: str, names: Sequence[str]) -> DataFrame:
    """``table_name, row_count`` of stored tables, counted by Spark from the written files."""
    counts = None
    for name in names:
        one = read_table(spark, store, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
