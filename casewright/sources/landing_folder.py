"""Landing folders: what lies in them, and the case files and reports they deliver.

Every XML case is one file `<name>.xml`.  A converted report is two files, its
running text `<name>.raw.txt` and its coverage table `<name>.table.txt`.
`encoded` says that names are percent-encoded, as some transfers leave them.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.sources.outputs import store_aside

#: The file endings of each kind of text.
ENDINGS = {"xml": ".xml", "raw": ".raw.txt", "table_text": ".table.txt"}
#: File contents that a task hands on at a time, or a single larger file.
BATCH_BYTES = 4_000_000


def _qualified(spark: SparkSession, folder: str):
    """The folder's file system and its full path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(path)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder: path, modified in milliseconds, and size, null for a folder."""
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            paths, times, sizes = [], [], []
            with os.scandir(folder) as entries:
                for entry in entries:
                    try:
                        found = entry.stat()
                    except FileNotFoundError:  # moved away since, or a link to nothing
                        continue
                    paths.append(entry.path)
                    times.append(found.st_mtime_ns // 1_000_000)
                    sizes.append(None if stat.S_ISDIR(found.st_mode) else found.st_size)
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), pa.array(times, pa.int64()), pa.array(sizes, pa.int64())],
                                             names=["path", "modified", "size_bytes"])


def _mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """The files below a folder that all machines have mounted.  Tasks list its folders, one level after the other."""
    tasks, levels = spark.sparkContext.defaultParallelism, []
    folders = spark.createDataFrame([(os.fsencode(root),)], "path binary")
    while not levels or not folders.isEmpty():
        found = folders.repartition(tasks).mapInArrow(_list_folders, "path binary, modified long, size_bytes long")
        levels.append(store_aside(found, "file_inventory", "level"))
        folders = levels[-1].where("size_bytes is null").select("path")
    path = F.concat(F.lit("file:"), F.make_valid_utf8(F.col("path").cast("string")))
    return reduce(DataFrame.unionByName, levels).where("size_bytes is not null").select(path.alias("file_path"), "modified", "size_bytes", "path")


def _remote_files(spark: SparkSession, files, root) -> DataFrame:
    """The files below a folder of any other file system, whose client runs on the Spark driver."""
    found, listing = [], files.listFiles(root, True)
    while listing.hasNext():
        file = listing.next()
        found.append((file.getPath().toString(), file.getModificationTime(), file.getLen()))
    columns = list(zip(*found)) or [()] * 3
    types = {"file_path": pa.string(), "modified": pa.int64(), "size_bytes": pa.int64()}
    return spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types)))


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of `file_inventory`, and for mounted folders `path`, the bytes by which a task opens the file."""
    files, root = _qualified(spark, folder)
    uri = root.toUri()
    rows = _mounted_files(spark, uri.getPath()) if uri.getScheme() == "file" else _remote_files(spark, files, root)
    return rows.withColumn("modified", F.timestamp_millis("modified").cast("timestamp_ntz"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, modified, size_bytes) of every file at any depth: empty, hidden and temporary ones too.

    Spark's file sources skip such files, so the file system itself is asked.
    """
    return _inventory(spark, folder).drop("path")


def relative_path(spark: SparkSession, folder: str, path: str = "file_path", encoded: bool = False) -> Column:
    """The path below `folder`, with a leading '/'."""
    _, root = _qualified(spark, folder)
    below = F.expr(f"substring(`{path}`, {len(root.toString().rstrip('/')) + 1})")
    return F.url_decode(below) if encoded else below


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the path of a file, by what the file holds."""
    for batch in batches:
        start, contents, size = 0, [], 0
        for i, path in enumerate(batch.column(batch.num_columns - 1).to_pylist(), 1):
            with open(path, "rb") as file:
                contents.append(file.read())
            size += len(contents[-1])
            if size >= BATCH_BYTES or i == batch.num_rows:
                others = batch.slice(start, i - start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, pa.array(contents, pa.binary())], names=["file_path", "modified", "content"])
                start, contents, size = i, [], 0


def _contents(spark: SparkSession, folder: str, inventory: DataFrame, ending: str) -> DataFrame:
    """(file_path, modified, content) of the files with this ending that aren't empty or hidden.

    Tasks open the files of a mounted folder by the inventory.  Spark's own
    source would list the folder again on the Spark driver.
    """
    if "path" in inventory.columns:
        hidden = relative_path(spark, folder).rlike(r"/(\.|_[^/=]*(/|$))")
        files = inventory.where((F.col("size_bytes") > 0) & F.col("file_path").endswith(ending) & ~hidden)
        return files.select("file_path", "modified", "path").repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(
            _read_files, "file_path string, modified timestamp_ntz, content binary")
    scanned = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + ending).load(folder)
    return scanned.where("length > 0").select(
        F.col("path").alias("file_path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified"), "content")


def _texts(spark: SparkSession, folder: str, inventory: DataFrame, kind: str, encoded: bool) -> DataFrame:
    """(file_path, modified, text) of the files of one kind, texts unchanged, without the ending in report paths."""
    read = _contents(spark, folder, inventory, ENDINGS[kind]).select(
        "file_path", "modified", F.make_valid_utf8(F.col("content").cast("string")).alias(kind))
    name = F.substring_index("file_path", "/", -1)
    empty = inventory.where((F.col("size_bytes") == 0) & name.endswith(ENDINGS[kind]) & ~name.rlike("^[._]")).select(
        "file_path", "modified", F.lit("").alias(kind))
    path = relative_path(spark, folder, encoded=encoded)
    if kind != "xml":
        path = F.regexp_replace(path, ENDINGS[kind].replace(".", r"\.") + "$", "")
    return read.unionByName(empty).withColumn("file_path", path)


def landing_documents(spark: SparkSession, folder: str, encoded: bool = False) -> tuple[DataFrame, DataFrame]:
    """The documents of a landing folder, and the reports that lack one of their two files.

    Documents have feed (`xml` or `report`), file_path below the folder,
    modified (a report's later file), and xml or raw and table_text.  Texts are
    UTF-8 and come back as they are; bytes that aren't become the replacement
    character.  Malformed XML is a document like any other.  Names starting with
    '.' or '_' belong to unfinished transfers and are left for the next load.
    The second table has file_path, modified and `missing`, the absent part; it
    is found from the names alone.
    """
    inventory = _inventory(spark, folder)
    none = F.lit(None).cast("string")
    xml, raw, table = (_texts(spark, folder, inventory, kind, encoded) for kind in ENDINGS)
    both = raw.join(table.withColumnRenamed("modified", "_modified"), "file_path")
    documents = xml.select(F.lit("xml").alias("feed"), "file_path", "modified", "xml", none.alias("raw"), none.alias("table_text"))
    documents = documents.unionByName(both.select(
        F.lit("report").alias("feed"), "file_path", F.greatest("modified", "_modified").alias("modified"), none.alias("xml"),
        "raw", "table_text"))
    pattern = r"^(.*)\.(raw|table)\.txt$"
    path = relative_path(spark, folder, encoded=encoded)
    parts = inventory.where(~F.substring_index("file_path", "/", -1).rlike("^[._]")).select(
        F.regexp_extract(path, pattern, 1).alias("file_path"), F.regexp_extract(path, pattern, 2).alias("part"), "modified")
    halves = parts.where("part <> ''").groupBy("file_path").agg(F.max("modified").alias("modified"), F.collect_set("part").alias("_parts"))
    return documents, halves.where(F.size("_parts") == 1).select(
        "file_path", "modified", F.when(F.array_contains("_parts", "raw"), "table_text").otherwise("raw").alias("missing"))
