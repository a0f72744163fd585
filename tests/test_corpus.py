"""Corpus files: live scans equal stored scans; records cut back to the content."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tiertext.sources import corpus as cp
from tiertext.sources import tables

# Made-up corpus files for the test: a preamble, CRLF, an empty piece, a forwarded header,
# a name without a dot and a hidden empty file.
FILES = {
    "news/rec/rec.sport.baseball.txt": "Archive-name: faq\r\nFrom: a\r\nbody one\r\nFrom:\n\nFrom: b\n",
    "news/rec/rec.autos": "From: c\nquoted From: d\nFrom:",
    "news/README": "read me From: nobody",
    "news/rec/.keep": "",
}


def _write(root):
    for rel, content in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(content)


def test_scan_reads_every_file_whole(spark, scratch_dir):
    _write(scratch_dir)
    scan = cp.scan_files(spark, scratch_dir)
    got = {r["path"][len(scratch_dir) + 1:]: r["content"] for r in scan.collect()}
    assert got == FILES


def test_records_restore_the_content(spark, scratch_dir):
    _write(scratch_dir)
    scan = cp.scan_files(spark, scratch_dir)
    recs = cp.split_records(scan, keep=["path"]).collect()
    by_file = {}
    for r in recs:
        by_file.setdefault(r["path"], []).append((r["record_no"], r["text"]))
    for path, pieces in by_file.items():
        texts = [t for _, t in sorted(pieces)]
        content = FILES[path[len(scratch_dir) + 1:]]
        assert texts == [p for p in content.split("From:") if p != ""]


def test_file_names_with_special_characters(spark, scratch_dir):
    names = ["comp.lang.c++.txt", "comp.50%off.txt", "comp.two words.txt"]
    for name in names:
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write("From: " + name)
    files = {(r["file_id"], r["path"]) for r in cp.scan_files(spark, scratch_dir).collect()}
    assert {os.path.basename(path) for _, path in files} == set(names)
    assert {(r["file_id"], r["path"]) for r in cp.scan_records(spark, scratch_dir).collect()} == files


def test_labels_from_file_names(spark):
    df = spark.createDataFrame([(1, "/c/r/music/music.guitar.repair.txt"), (2, "/c/r/README"),
                                (3, "/c/r/x/.keep")], "file_id long, path string")
    got = {r["file_id"]: (r["parent"], r["child"]) for r in cp.path_labels(df).collect()}
    assert got == {1: ("music", "guitar.repair.txt"), 2: ("README", None), 3: ("", "keep")}


def test_stored_scan_counts(spark, mid_dir):
    files = tables.corpus_files(spark, mid_dir)
    counts = cp.corpus_counts(files).collect()
    total = [r for r in counts if r["sample_group"] is None][0]
    groups = [r for r in counts if r["sample_group"] is not None]
    assert total["n_files"] == files.count() == sum(r["n_files"] for r in groups)
    assert total["n_records"] == sum(r["n_records"] for r in groups)
    assert files.where(F.col("content").isNull()).count() == 0


def test_record_scan_of_split_files(spark, scratch_dir):
    # Made-up large file: many records, read in many small splits.
    big = "preamble\r\n" + "".join(f"From: sender{i}\nline {i}\r\n" for i in range(400))
    files = dict(FILES, **{"news/big/big.many.txt": big})
    for rel, content in files.items():
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(content)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = sorted((r["path"], r["record_no"], r["text"])
                     for r in cp.scan_records(spark, scratch_dir).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((r["path"], r["record_no"], r["text"]) for r in cp.split_records(
        cp.scan_files(spark, scratch_dir).where(~F.col("path").contains("/.")),
        keep=["path"]).collect())
    assert got == want and len(got) > 400


def _write_table_as_folder(spark, data_dir, base):
    """Write every stored corpus file under ``base`` at its stored path."""
    for r in tables.corpus_files(spark, data_dir).select("path", "content").collect():
        path = base + r["path"]
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(r["content"])


def test_live_scan_groups_match_the_stored_scan(spark, small_dir, scratch_dir):
    _write_table_as_folder(spark, small_dir, scratch_dir)
    live = cp.scan_files(spark, os.path.join(scratch_dir, "corpora", "*"))
    stored = tables.corpus_files(spark, small_dir)
    strip = len(scratch_dir)
    got = sorted((r["sample_group"][strip:], r["n_files"], r["n_records"])
                 for r in cp.corpus_counts(live).collect() if r["sample_group"])
    want = sorted(tuple(r) for r in cp.corpus_counts(stored).collect() if r["sample_group"])
    assert got == want


def test_experiment_on_a_corpus_root(spark, small_dir, scratch_dir):
    from tiertext.plans import experiments

    _write_table_as_folder(spark, small_dir, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    metrics = {r["metric"]: r["value"] for r in experiments.run_flat(
        os.path.join(scratch_dir, "corpora", "*"), ["the", "a"], out).collect()}
    assert metrics["n_train"] + metrics["n_validation"] == metrics["n_sample"] > 0
    assert 0 <= metrics["accuracy"] <= 1
    assert sorted(os.listdir(out)) == ["confusion_matrix", "folds", "metrics", "vocabulary"]


def test_ingest_rerun_replaces(spark, small_dir, scratch_dir):
    from tiertext.plans import corpus as plans_corpus

    files = tables.corpus_files(spark, small_dir)
    out = os.path.join(scratch_dir, "records")
    first = plans_corpus.ingest_corpus(files, out, out + "-quarantine").count()
    again = plans_corpus.ingest_corpus(files, out, out + "-quarantine")
    assert again.count() == first == cp.split_records(files).count()
    assert again.select("file_id", "record_no").distinct().count() == first
    quarantined = spark.read.parquet(out + "-quarantine").collect()
    assert quarantined and all(r["child"] is None for r in quarantined)
