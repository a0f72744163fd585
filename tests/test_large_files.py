"""Files read in byte ranges give the records of the whole files. The contents are made up for the test."""

from __future__ import annotations

import io
import os

import pytest

from tiertext.plans.corpus import ingest_large_files
from tiertext.sources import corpus as cp

FILES = {
    "rec.cats.txt": "preamble é\r\nFrom: a\nFrom:From: \U0001f600 b FromFrom:: c\n",
    ".hidden.x": "From:one From:two",
    "README": "no delimiter at all",
    "sci.empty": "",
    "sci.only": "From:From:",
}


def pieces(text: str) -> list[str]:
    return [p for p in text.split("From:") if p]


@pytest.mark.parametrize("read_bytes", [1, 3, 7, 1 << 20])
def test_any_ranges_give_the_same_records(monkeypatch, read_bytes):
    monkeypatch.setattr(cp, "READ_BYTES", read_bytes)
    for text in FILES.values():
        data = text.encode()
        for size in range(1, len(data) + 2):
            found = [r.decode() for start in range(0, len(data), size)
                     for r in cp.records_of_range(io.BytesIO(data), start, start + size, b"From:")]
            assert found == pieces(text), (text, size)


def test_folder_of_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "corpus")
    os.makedirs(os.path.join(root, "more"))
    for i, (name, text) in enumerate(FILES.items()):
        with open(os.path.join(root, "more" if i % 2 else "", name), "w", newline="", encoding="utf-8") as out:
            out.write(text)
    want = {(name, i, name.split(".")[0], name.split(".", 1)[1] if "." in name else None, piece)
            for name, text in FILES.items() for i, piece in enumerate(pieces(text))}
    for size in (5, 1000):
        rows = ingest_large_files(spark, root, os.path.join(scratch_dir, "records"), size).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    with pytest.raises(ValueError, match="overlap"):
        cp.scan_large_files(spark, root, "aba")


def test_small_ranges_share_tasks(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ranges")
    os.makedirs(root)
    text = "".join(f"From:{i}" for i in range(500))
    with open(os.path.join(root, "sci.long"), "w") as out:
        out.write(text)
    records = cp.scan_large_files(spark, root, range_bytes=20)
    assert records.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert [r.text for r in records.orderBy("record_no").collect()] == pieces(text)
