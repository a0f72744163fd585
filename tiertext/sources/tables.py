"""Readers for the stored input tables, each with a fixed schema.

Tables are Parquet files or folders named ``<table>.parquet`` under a data
folder given by the caller.  Schemas are declared, never inferred, so a
column of the wrong type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAGGED_POSTS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("first_level_label", T.StringType()),
    T.StructField("second_level_label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CORPUS_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("page_requested", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "tagged_posts": TAGGED_POSTS,
    "corpus_files": CORPUS_FILES,
    "search_responses": SEARCH_RESPONSES,
    "web_pages": WEB_PAGES,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where a table is stored under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts."""
    return read_table(spark, data_dir, "tagged_posts")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored whole-file scans of corpus roots."""
    return read_table(spark, data_dir, "corpus_files")


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored search-API responses."""
    return read_table(spark, data_dir, "search_responses")


def web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched article pages."""
    return read_table(spark, data_dir, "web_pages")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list, one row per line."""
    return read_table(spark, data_dir, "stop_words")
