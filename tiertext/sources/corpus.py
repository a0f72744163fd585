"""Labelled text corpora stored as files: scanning, labels from names, records.

A corpus root holds one entry per *sample group*: a directory of files, or a
single file.  A file's name ``<parent>.<child>`` gives the labels of every
record in it (the directory never does), and records start at the delimiter
``From:``.  A scan yields one row per file ``(file_id, path, modified_at,
content)``; stored scans (a table of that shape) and folders on any Hadoop
file system give the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiertext.session import stored

DELIMITER = "From:"
RANGE_BYTES = 64 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
TASK_BYTES = 64 << 20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (a path or glob), hidden ones included.

    Gives the file's URI, its modification time, its size in bytes and the corpus root it was
    listed under (each directory the glob matches is a root).  Listing uses
    the Hadoop file system of the path, as Spark's own file index does, but
    keeps names starting with '.' or '_', which Spark's readers skip.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(root)
    fs = pattern.getFileSystem(conf)
    rows = []
    for status in fs.globStatus(pattern) or []:
        if status.isFile():
            parent = status.getPath().getParent().toString()
            rows.append((status.getPath().toString(), status.getModificationTime(), status.getLen(), parent))
            continue
        top = status.getPath().toString()
        it = fs.listFiles(status.getPath(), True)
        while it.hasNext():
            f = it.next()
            rows.append((f.getPath().toString(), f.getModificationTime(), f.getLen(), top))
    listed = spark.createDataFrame(rows, "uri string, mtime_ms long, size long, root_uri string")
    return listed.select("uri", F.timestamp_millis("mtime_ms").alias("modified_at"), "size", "root_uri")


def _local_path(uri: Column | str) -> Column:
    """An unescaped file URI as a plain path: scheme of local files removed."""
    col = F.col(uri) if isinstance(uri, str) else uri
    return F.regexp_replace(col, "^file:", "")


def _read_uri() -> Column:
    """The URI of the file a row was read from, unescaped as in a listing; a plus sign is no space."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _group_under_root(uri: str, root_uri: str) -> Column:
    """The root entry a file was listed under: root/first component below it."""
    rel = F.expr(f"substring({uri}, length({root_uri}) + 2)")
    first = F.substring_index(rel, "/", 1)
    return F.when(F.instr(rel, "/") > 0, F.concat(F.col(root_uri), F.lit("/"), first)) \
        .otherwise(F.col(uri))


def _opened(uri: str) -> pa.NativeFile:
    """A listed file, opened for reading at any place with pyarrow's file systems."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem().open_input_file(uri.removeprefix("file:"))
    filesystem, path = pafs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return filesystem.open_input_file(path)


def _read_whole(batches):
    """Read each listed file whole (for files Spark skips)."""
    for pdf in batches:
        contents = []
        for uri in pdf["uri"]:
            with _opened(uri) as stream:
                contents.append(stream.read().decode("utf-8", errors="replace"))
        yield pd.DataFrame({"uri": pdf["uri"], "content": contents})


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` (a path or glob) whole, with a fixed schema.

    Each directory the glob matches is a corpus root, and a file's
    ``sample_group`` is the root entry it was listed under.  Visible files
    are read by Spark's whole-text reader; hidden and empty
    files, which that reader skips, are read by a Python task over the
    listed paths.  Content is kept as stored (CR and LF kept); the key is a
    hash of the path.
    """
    listed = list_files(spark, root)
    read = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
            .select(_read_uri().alias("uri"), F.col("value").alias("content")))
    joined = listed.join(read, "uri", "left")
    skipped = (joined.where(F.col("content").isNull()).select("uri")
               .mapInPandas(_read_whole, "uri string, content string"))
    contents = joined.where(F.col("content").isNotNull()).select("uri", "content") \
        .unionByName(skipped)
    files = listed.join(contents, "uri")
    return files.select(
        F.xxhash64("uri").alias("file_id"), _local_path("uri").alias("path"),
        "modified_at", "content",
        _local_path(_group_under_root("uri", "root_uri")).alias("sample_group"))


def as_scan(files: DataFrame | str) -> DataFrame:
    """A corpus scan: the DataFrame itself, or a live scan of a root path or glob."""
    if isinstance(files, str):
        return scan_files(SparkSession.getActiveSession(), files)
    return files


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def sample_group(path: Column) -> Column:
    """The root entry a file was listed under.

    That is the path through the first directory below the root, or the
    whole path when the file sits directly in the root.
    """
    group = F.regexp_extract(path, r"^(/[^/]*/[^/]*/[^/]*)/", 1)
    return F.when(group == "", path).otherwise(group)


def with_file_columns(files: DataFrame) -> DataFrame:
    """Add ``file_name`` and, unless the scan has it, ``sample_group`` to a scan.

    Stored scans name paths ``/<area>/<root>/<entry>/...``, so the group is
    derived from the path; live scans carry the group of the root they
    were listed under.
    """
    out = files.withColumn("file_name", file_name(F.col("path")))
    if "sample_group" not in files.columns:
        out = out.withColumn("sample_group", sample_group(F.col("path")))
    return out


def corpus_scan(files: DataFrame) -> DataFrame:
    """One row per file: path, file name, sample group and whole content."""
    f = with_file_columns(files)
    return f.select("file_id", "path", "file_name", "sample_group", "content")


def with_path_labels(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add ``parent`` and ``child`` labels taken from the file name."""
    name = F.col(name_col)
    pos = F.instr(name, ".")
    child = F.when(pos > 0, F.substring(name, pos + 1, F.length(name)))
    return (files.withColumn("parent", F.substring_index(name, ".", 1))
            .withColumn("child", child))


def path_labels(files: DataFrame) -> DataFrame:
    """Parent and child topic labels of each file."""
    f = with_path_labels(files.withColumn("file_name", file_name(F.col("path"))))
    return f.select("file_id", "file_name", "parent", "child")


def record_pieces(content: Column, delimiter: str = DELIMITER) -> Column:
    """The non-empty pieces of ``content`` between delimiters, in order.

    The delimiter is literal and case-sensitive and may occur mid-line;
    whitespace-only pieces and text before the first delimiter are kept.
    """
    pattern = "\\Q" + delimiter + "\\E"
    return F.filter(F.split(F.coalesce(content, F.lit("")), pattern, -1), lambda p: p != "")


def split_records(files: DataFrame, delimiter: str = DELIMITER,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per record of each file: ``record_no`` (0-based) and ``text``.

    The split is a projection inside each file's row, so it needs no shuffle.
    """
    keep = keep or ["file_id"]
    return files.select(*keep, F.posexplode(record_pieces(F.col("content"), delimiter))
                        .alias("record_no", "text"))


def labelled_records(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Records labelled from their file's name, with the file's sample group."""
    f = with_path_labels(with_file_columns(files))
    recs = split_records(f, delimiter, ["file_id", "sample_group", "parent", "child"])
    return recs.select("file_id", F.col("record_no").cast("int").alias("record_no"),
                       "sample_group", "parent", "child", "text")


def records_per_file(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Files with their sample group and number of records (empty files give 0)."""
    f = with_file_columns(files)
    return f.select("file_id", "sample_group",
                    F.size(record_pieces(F.col("content"), delimiter)).cast("long")
                    .alias("n_records"))


def corpus_counts(files: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Files and records per sample group, with a grand total row (group null)."""
    per_file = records_per_file(files, delimiter)
    return (per_file.rollup("sample_group")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_records").alias("n_records"))
            .select("sample_group", "n_files",
                    F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records")))


def scan_records(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Records of every file under ``root``, read directly at the delimiter.

    For corpora whose files are too large to hold as one row: the delimiter
    is the reader's line separator, so a large file is split across tasks
    like any text file.  ``record_no`` is exact: within each file split rows
    keep their order, so a record's number is the records in the file's
    earlier splits (a prefix sum over one row per split) plus its place in
    its own split.  Gives the rows of ``split_records`` with ``file_id`` and
    ``path`` as ``scan_files`` gives them (hidden files are not read).
    """
    pieces = (spark.read.text(root, lineSep=delimiter, recursiveFileLookup=True)
              .select(_read_uri().alias("uri"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.col("value").alias("text"))
              .where(F.length("text") > 0)
              .withColumn("seq", F.monotonically_increasing_id()))
    per_block = pieces.groupBy("uri", "block").agg(F.count(F.lit(1)).alias("n"),
                                                  F.min("seq").alias("first"))
    # One row per file split: a file's window holds as many rows as it has splits.
    earlier = Window.partitionBy("uri").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = pieces.join(offsets.select("uri", "block", "offset", "first"), ["uri", "block"])
    return numbered.select(
        F.xxhash64("uri").alias("file_id"),
        _local_path("uri").alias("path"),
        (F.col("offset") + F.col("seq") - F.col("first")).cast("int").alias("record_no"),
        "text")


def records_of_range(stream, start: int, end: int, delimiter: bytes) -> Iterator[bytes]:
    """The non-empty records that begin in the bytes from ``start`` to ``end`` of a file.

    A record begins at a delimiter, the first one also at the start of the file.
    It is read to its end, however far behind the range that lies, so a range
    boundary inside a record, a character or a delimiter makes no difference.
    """
    stream.seek(start)
    data, base, search = b"", start, 0
    begin = 0 if start == 0 else None  # where the current record starts in data
    while True:
        at = data.find(delimiter, search)
        if at < 0:
            search = max(search, len(data) - len(delimiter) + 1)
            if begin is None and base + search >= end:
                return
            if not (more := stream.read(READ_BYTES)):
                if begin is not None and begin < len(data):
                    yield data[begin:]
                return
            done = search if begin is None else begin
            data, base, search = data[done:] + more, base + done, search - done
            begin = None if begin is None else 0
            continue
        if begin is not None and at > begin:
            yield data[begin:at]
        if base + at >= end:
            return
        begin = search = at + len(delimiter)


def scan_large_files(spark: SparkSession, root: str, delimiter: str = DELIMITER,
                     range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of files of any size under ``root``, hidden files included.

    Rows (path, file_name, record_no, text) as ``split_records`` would give them for
    the whole contents.  Files are read in byte ranges, each by its own task, and no
    file is ever one value.  A first pass counts the records of every range; with the
    sums of earlier ranges the second one numbers them, so no text is shuffled.
    """
    sought = delimiter.encode()
    if any(sought.startswith(sought[i:]) for i in range(1, len(sought))):
        raise ValueError(f"occurrences of {delimiter!r} can overlap, so ranges can't be cut at it")
    files = list_files(spark, root).where("size > 0")
    n_ranges, size = files.agg(F.sum(F.ceil(F.col("size") / range_bytes)), F.sum("size")).first()
    # Enough tasks for all cores; more only if each of them has plenty to read.
    n_tasks = min(n_ranges or 1, max(2 * spark.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES))
    step = F.lit(range_bytes).cast("long")
    ranges = files.select("uri", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, step)).alias("start")).repartition(n_tasks)

    def count(batches):
        for batch in batches:
            for uri, start in zip(batch["uri"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with _opened(uri) as stream:
                    n = sum(1 for _ in records_of_range(stream, start, start + range_bytes, sought))
                yield pa.record_batch({"uri": [uri], "start": [start], "n": [n]})

    def read(batches):
        for batch in batches:
            for uri, start, first in zip(*(batch[c].to_pylist() for c in ("uri", "start", "first")), strict=True):
                with _opened(uri) as stream:
                    texts, size = [], 0
                    for record in records_of_range(stream, start, start + range_bytes, sought):
                        texts.append(record.decode("utf-8", errors="replace"))
                        size += len(record)
                        if size > BATCH_BYTES:
                            yield numbered(uri, first, texts)
                            first, texts, size = first + len(texts), [], 0
                    yield numbered(uri, first, texts)

    def numbered(uri: str, first: int, texts: list[str]) -> pa.RecordBatch:
        return pa.record_batch({"uri": pa.array([uri] * len(texts), pa.string()), "text": pa.array(texts, pa.string()),
                                "record_no": pa.array(range(first, first + len(texts)), pa.int64())})

    # One row per range: a file's window holds as many rows as it has ranges.
    earlier = Window.partitionBy("uri").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(ranges.mapInArrow(count, "uri string, start long, n long"), "range-counts")
    placed = counted.select("uri", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    records = placed.repartition(n_tasks).mapInArrow(read, "uri string, text string, record_no long")
    path = _local_path("uri")
    return records.select(path.alias("path"), file_name(path).alias("file_name"), "record_no", "text")
