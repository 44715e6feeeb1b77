"""CSV records read in pieces equal what Python's csv module reads from the whole file."""

from __future__ import annotations

import csv
import io
import random

import pytest

from jamlens.sources.csv_records import csv_records, pieces_of_content, pieces_of_files

FIELDS = ["plain", "", "with, comma", 'a "quoted" word', "two\nlines", "\n\n", '"', "ends with\r\n", "été", " kept "]


def made_up_file(rng: random.Random, header: list[str], rows: int, end: str, mark: bool) -> tuple[bytes, list[tuple]]:
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=end)
    writer.writerow(header)
    cells = [["x", *(rng.choice(FIELDS) for _ in header[1:])] for _ in range(rows)]
    writer.writerows(cells)
    want = [tuple(dict(zip(header, r)).get(c) or None for c in ("id", "a", "b")) for r in cells]
    return out.getvalue().encode("utf-8-sig" if mark else "utf-8"), want


@pytest.mark.parametrize("piece", [40, 64, 1000, 1 << 20])
def test_pieces_of_any_size_give_the_same_records(spark, tmp_path, piece):
    rng = random.Random(piece)
    files, want = [], []
    for k, header in enumerate((["id", "a", "b"], ["id", "b", "other", "a"], ["id", "", "a"])):
        data, rows = made_up_file(rng, header, 60, "\r\n" if k % 2 else "\n", k == 1)
        files.append((f"f{k}.csv", bytearray(data.rstrip(b"\r\n") if k == 2 else data)))
        want += [(f"f{k}.csv", *r) for r in rows]
    key = lambda r: tuple(x or "" for x in r)
    got = csv_records(pieces_of_content(spark.createDataFrame(files, "path string, content binary"), piece), ["id", "a", "b"])
    assert sorted(map(tuple, got.rows.collect()), key=key) == sorted(want, key=key)
    assert {r["path"]: r["header"] for r in got.files.collect()}["f1.csv"] == ["id", "b", "other", "a"]
    for name, data in files:
        (tmp_path / name).write_bytes(data)
    landed = csv_records(pieces_of_files(spark, [str(tmp_path)], piece), ["id", "a", "b"]).rows.collect()
    assert sorted(((r[0].rpartition("/")[2], *r[1:]) for r in landed), key=key) == sorted(want, key=key)


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    data, _ = made_up_file(random.Random(1), ["id", "a", "b"], 20_000, "\n", False)
    pieces = pieces_of_content(spark.createDataFrame([("large.csv", bytearray(data))], "path string, content binary"), 10_000)
    joins_small = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(joins_small, "false")
        assert len({p for p, in pieces.selectExpr("spark_partition_id()").collect()}) > 1
    finally:
        spark.conf.set(joins_small, "true")
    (tmp_path / "large.csv").write_bytes(data)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        found = pieces_of_files(spark, [str(tmp_path)])
        assert found.rdd.getNumPartitions() > 3
        assert csv_records(found, ["id"]).rows.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_odd_files(spark):
    files = [("empty.csv", b""), ("header.csv", b"id,a"), ("ragged.csv", b"id,a\n1\n2,b,c\n\n3,d\n"), ("bytes.csv", b"id,a\n4,\xff\n")]
    got = csv_records(pieces_of_content(spark.createDataFrame([(p, bytearray(c)) for p, c in files] + [("null.csv", None)], "path string, content binary")), ["id", "a"])
    assert {r["id"]: r["a"] for r in got.rows.collect()} == {"1": None, "2": "b", "3": "d", "4": "�"}
    assert {r["path"] for r in got.files.collect()} == {"empty.csv", "header.csv", "ragged.csv", "bytes.csv"}
