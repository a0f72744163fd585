"""Jobs over corpus files: scan, labels, records, counts, ingest and samples.

Every job takes a SparkSession and the folder holding the stored tables (the
``corpus_files`` table is a stored whole-file scan of corpus roots) and
returns a DataFrame.  ``ingest_corpus`` and the samplers also work on a scan
of a live folder (``sources.corpus.scan_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiertext.operators import sampling as sp
from tiertext.session import work_path
from tiertext.sources import corpus as cp
from tiertext.sources import tables

RECORD_COLUMNS = ["file_id", "record_no", "parent", "child", "text"]
PER_CLASS = 1000
PER_FILE = 100
SEED = 42


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.corpus_files(spark, data_dir)


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus file with its file name, sample group and whole content."""
    return cp.corpus_scan(_files(spark, data_dir))


def path_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent and child topic of every corpus file, from its name."""
    return cp.path_labels(_files(spark, data_dir))


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message records of every corpus file, numbered in order."""
    recs = cp.split_records(_files(spark, data_dir))
    return recs.select("file_id", F.col("record_no").cast("int").alias("record_no"), "text")


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and records per sample group, with a total row."""
    return cp.corpus_counts(_files(spark, data_dir))


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cut from corpus files and labelled posts in one corpus, repeats kept."""
    recs = cp.labelled_records(_files(spark, data_dir))
    posts = tables.tagged_posts(spark, data_dir)
    from_files = recs.select(F.lit("file").alias("source"), "parent", "child", "text")
    from_posts = posts.select(F.lit("post").alias("source"),
                              F.col("first_level_label").alias("parent"),
                              F.col("second_level_label").alias("child"), "text")
    return from_files.unionByName(from_posts)


def ingest_corpus(files: DataFrame | str, out_path: str, quarantine_path: str | None = None
                  ) -> DataFrame:
    """Cut files into labelled records and write them as a Parquet table.

    ``files`` is a corpus scan or the root path (or glob) of a corpus folder.

    Rerunning replaces the table instead of adding to it.  Files whose name
    has no dot have no child label; they are still written (child null) and,
    when ``quarantine_path`` is given, listed there.  Returns the table as
    written, read back from ``out_path``.
    """
    files = cp.as_scan(files)
    spark = files.sparkSession
    recs = cp.labelled_records(files).select(*RECORD_COLUMNS)
    recs.write.mode("overwrite").parquet(out_path)
    if quarantine_path is not None:
        named = cp.path_labels(files).where(F.col("child").isNull())
        named.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def ingest_large_files(spark: SparkSession, root: str, out_path: str,
                       range_bytes: int = cp.RANGE_BYTES) -> DataFrame:
    """Cut the files under ``root``, of any size, into labelled records and write them as a table.

    Rows (file_name, record_no, parent, child, text); rerunning replaces the table.
    """
    records = cp.with_path_labels(cp.scan_large_files(spark, root, range_bytes=range_bytes))
    records.select("file_name", "record_no", "parent", "child", "text").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def records_per_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored corpus file with its sample group and record count."""
    return cp.records_per_file(_files(spark, data_dir))


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All corpus records, labelled, written as a table under the work folder."""
    out = work_path(spark, "corpus-records")
    return ingest_corpus(_files(spark, data_dir), out, out + "-quarantine")


def sample_report(files: DataFrame, sample: DataFrame) -> DataFrame:
    """Per sample group: files, records, and records drawn into ``sample``."""
    per_file = cp.records_per_file(files)
    groups = per_file.groupBy("sample_group").agg(F.count(F.lit(1)).alias("n_files"),
                                                  F.sum("n_records").alias("n_records"))
    drawn = (sample.join(per_file.select("file_id", "sample_group"), "file_id")
             .groupBy("sample_group").agg(F.count(F.lit(1)).alias("n_sampled")))
    return (groups.join(drawn, "sample_group", "left")
            .select("sample_group", "n_files", F.col("n_records").cast("long").alias("n_records"),
                    F.coalesce(F.col("n_sampled"), F.lit(0)).alias("n_sampled")))


def _with_report(files: DataFrame, sample: DataFrame, report_path: str | None) -> DataFrame:
    """Write the sample and its per-group report; return the sample as written."""
    if report_path is None:
        return sample
    spark = files.sparkSession
    sample.write.mode("errorifexists").parquet(f"{report_path}/sample")
    written = spark.read.parquet(f"{report_path}/sample")
    sample_report(files, written).write.mode("errorifexists").parquet(f"{report_path}/report")
    return written


def load_sample_per_class(spark: SparkSession, data_dir: str, per_class: int = PER_CLASS,
                          seed: int = SEED) -> DataFrame:
    """A balanced sample of corpus records: each group's budget shared among its files."""
    files = _files(spark, data_dir)
    return _with_report(files, sample_corpus_per_class(files, per_class, seed),
                        work_path(spark, "sample-per-class"))


def sample_corpus_per_class(files: DataFrame | str, per_class: int = PER_CLASS,
                            seed: int = SEED) -> DataFrame:
    """A balanced sample of the records of a corpus scan (or of a root path or glob)."""
    files = cp.as_scan(files)
    recs = cp.labelled_records(files)
    # Every file of a group counts towards its quota, empty ones too.
    strata = cp.with_file_columns(files).select("sample_group", "file_id")
    sample = sp.sample_strata(recs, ["sample_group"], ["file_id"], per_class, seed,
                              ["file_id", "record_no"], strata_counts=strata)
    return sample.select(*RECORD_COLUMNS)


def load_sample_per_subclass(spark: SparkSession, data_dir: str, n: int = PER_FILE,
                             seed: int = SEED) -> DataFrame:
    """At most ``n`` random records of every file."""
    files = _files(spark, data_dir)
    return _with_report(files, sample_corpus_per_file(files, n, seed),
                        work_path(spark, "sample-per-file"))


def sample_corpus_per_file(files: DataFrame | str, n: int = PER_FILE,
                           seed: int = SEED) -> DataFrame:
    """At most ``n`` random records of every file of a corpus scan (or of a root)."""
    recs = cp.labelled_records(cp.as_scan(files))
    sample = sp.sample_per_stratum(recs, ["file_id"], n, seed, ["file_id", "record_no"])
    return sample.select(*RECORD_COLUMNS)


# ---- reference SQL (DuckDB) over the stored tables, for tests --------------------------------

_SAMPLE_GROUP_SQL = ("CASE WHEN regexp_matches(path, '^/[^/]*/[^/]*/[^/]*/') "
                     "THEN regexp_extract(path, '^(/[^/]*/[^/]*/[^/]*)/', 1) ELSE path END")
_RECORDS_SQL = "list_filter(string_split(content, 'From:'), lambda x: x <> '')"

CORPUS_SCAN_SQL = f"""
SELECT file_id, path, regexp_extract(path, '[^/]*$') AS file_name,
       {_SAMPLE_GROUP_SQL} AS sample_group, content
FROM corpus_files
"""

PATH_LABELS_SQL = """
WITH f AS (SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name FROM corpus_files)
SELECT file_id, file_name, split_part(file_name, '.', 1) AS parent,
       CASE WHEN strpos(file_name, '.') > 0 THEN substr(file_name, strpos(file_name, '.') + 1)
       END AS child
FROM f
"""

SPLIT_RECORDS_SQL = f"""
WITH pieces AS (SELECT file_id, {_RECORDS_SQL} AS p FROM corpus_files)
SELECT file_id, CAST(unnest(range(len(p))) AS INTEGER) AS record_no, unnest(p) AS text
FROM pieces
"""

CORPUS_COUNTS_SQL = f"""
WITH f AS (SELECT {_SAMPLE_GROUP_SQL} AS sample_group, len({_RECORDS_SQL}) AS n
           FROM corpus_files)
SELECT sample_group, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_records
FROM f GROUP BY ROLLUP (sample_group)
"""
