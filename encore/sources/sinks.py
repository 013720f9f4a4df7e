"""Writers: curated layers, published marts and dashboard CSV files.

File-system work goes through Hadoop's FileSystem API, so the same code runs on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path` (none when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all data files under a path (hidden and marker files are skipped)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return int(status.getLen())
    files = fs.listFiles(jpath, True)
    size = 0
    while files.hasNext():
        f = files.next()
        name = f.getPath().getName()
        if not name.startswith(("_", ".")):
            size += int(f.getLen())
    return size


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest data file right under a folder."""
    fs, jpath = _fs(spark, path)
    return max((int(f.getLen()) for f in fs.listStatus(jpath) if not f.getPath().getName().startswith(("_", "."))), default=0)


def stage(df: DataFrame, path: str) -> str:
    """Write the next version of a table beside `path`, where readers still see the current one."""
    target = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return target


def switch(spark: SparkSession, staged: str) -> str:
    """Put a staged table at its path, which is returned; the table it replaces is set aside.

    The earlier table is renamed to `<path>.earlier-...`, for the owner of the folder to
    expire, and comes back if the new one can't take its place.
    """
    path = staged.rpartition(".staged-")[0]
    fs, final = _fs(spark, path)
    earlier = _jpath(spark, f"{path}.earlier-{uuid.uuid4().hex[:16]}")
    replaces = fs.exists(final)
    if replaces and not fs.rename(final, earlier):
        raise OSError(f"could not set aside {path}")
    if not fs.rename(_jpath(spark, staged), final):
        if replaces:
            fs.rename(earlier, final)
        raise OSError(f"could not publish {path}")
    return path


def publish(df: DataFrame, path: str) -> str:
    """Replace the table at `path`, a plain Parquet table, once its new version is complete.

    A build that fails leaves the table as it was.
    """
    return switch(df.sparkSession, stage(df, path))


def _replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename `src` to `dst`, replacing a file already at `dst`."""
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    src_j, dst_j = _jpath(spark, src), _jpath(spark, dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_j.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src_j, dst_j, options)


def export_csv(df: DataFrame, folder: str, name: str, order: list) -> tuple[str, int]:
    """Write one ordered CSV file `<folder>/<name>.csv` for a dashboard.

    UTF-8 with a byte-order mark (carried as the first character of the first header
    name), a header line, comma separators, quoting only where needed, NULL as an empty
    field and rows in `order`. One file means one writer, so this is meant for marts.
    Returns the file path and its size in bytes.
    """
    spark = df.sparkSession
    first = df.columns[0]
    staged = f"{folder.rstrip('/')}/.{name}.{uuid.uuid4().hex[:8]}"
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .withColumnRenamed(first, "﻿" + first)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(staged)
    )
    fs, staged_j = _fs(spark, staged)
    parts = [s.getPath() for s in fs.listStatus(staged_j) if s.getPath().getName().startswith("part-")]
    final_path = f"{folder.rstrip('/')}/{name}.csv"
    final = _jpath(spark, final_path)
    if len(parts) == 1:
        _replace(spark, parts[0].toString(), final_path)
    else:
        # An empty mart leaves no part file; write the header line alone.
        header = ",".join(["﻿" + first] + df.columns[1:]) + "\n"
        out = fs.create(final, True)
        out.write(bytearray(header.encode("utf-8")))
        out.close()
    # The staging folder was made by this call.
    fs.delete(staged_j, True)
    return f"{folder.rstrip('/')}/{name}.csv", int(fs.getFileStatus(final).getLen())


def null_cells(df: DataFrame):
    """Column expression summing NULL cells over all columns of `df`."""
    total = F.lit(0)
    for c in df.columns:
        total = total + F.count_if(F.col(c).isNull())
    return total
