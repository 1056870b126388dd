import hashlib
import struct
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tesserae.llm import web_archive as archive

SCHEMA = "record_id bigint, uri string, payload binary, digest int"


def test_records_read_back(spark, tmp_path):
    big = "é".encode() * 600
    rows = [(1, "http://a/\r\nx", big), (7, None, big), (3, "http://b", big[:-2] + b"xy"), (4, "", b"small"), (5, "", b"small")]
    rows += [(6, "http://c", None), (-8, "http://d", b"\r\n\r\nWARC/1.1" * 200)]
    frame = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA).repartition(2)
    packages = archive.write_packages(archive.mark_revisits(frame), str(tmp_path), package_bytes=200)
    assert packages.count() > 2
    found = {row.record_id: row for row in archive.read_records(packages).collect()}
    assert len(found) == len(rows)
    for record_id, _, payload in rows:
        row, payload = found[record_id], payload or b""
        assert row.digest == hashlib.sha1(payload).hexdigest()
        if record_id == 1:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", 7, None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    assert found[1].uri == "http://a/x"


def test_records_with_one_payload_are_spread(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        page = F.when(F.col("id") % 5 == 0, F.col("id").cast("string")).otherwise(F.lit("p" * 2000)).cast("binary")
        records = spark.range(2000).select(F.col("id").alias("record_id"), F.lit("").alias("uri"), page.alias("payload"))
        marked = archive.mark_revisits(records).withColumn("task", F.spark_partition_id())
        sizes = [row["count"] for row in marked.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_repeated_records_and_a_very_long_one(spark, tmp_path):
    rows = [(1, "u", b"x" * 3_000_000), (2, "u", b"y" * 1500), (2, "u", b"y" * 1500), (3, "v", b"y" * 1500)]
    frame = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    read = archive.read_records(archive.write_packages(archive.mark_revisits(frame), str(tmp_path))).collect()
    found = sorted((row.record_id, row.record_type, row.refers_to, len(row.payload or b"")) for row in read)
    assert found == [(1, "response", None, 3_000_000), *[(2, "revisit", 3, 0)] * 2, (3, "response", None, 1500)]


def test_no_pages(spark, tmp_path):
    packages = archive.write_packages(archive.mark_revisits(spark.createDataFrame([], SCHEMA)), str(tmp_path))
    assert archive.read_records(packages).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_a_package(wide, tmp_path, monkeypatch):
    if wide:  # lets the writer use the 64-bit records that otherwise only huge archives have
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "package.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("first", b"0123456789abcdef")
        package.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"second content")
        package.comment = b"a comment"
    with pa.OSFile(str(path)) as file:
        members = archive.package_members(file)
        assert set(members) == {"first", "second"}
        start, length = members["second"]
        assert file.read_at(length, start) == b"second content"
    assert (b"PK\x06\x06" in path.read_bytes()) == wide


def test_other_files_are_refused(tmp_path):
    (tmp_path / "text").write_bytes(struct.pack("<I", 7) * 40)
    with pa.OSFile(str(tmp_path / "text")) as file, pytest.raises(ValueError):
        archive.package_members(file)


def test_revisits_are_described_by_their_response(spark, tmp_path):
    html = {1: "é" * 700, 2: "small", 3: "é" * 700, 4: None, 5: "small", 9: "é" * 700}
    pages = spark.createDataFrame([(i, f"http://{i}", text) for i, text in html.items()], "page_id bigint, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = {row.page_id: tuple(row)[1:] for row in archive.archived_pages_job(spark, str(tmp_path)).collect()}
    want = {}
    for i, text in html.items():
        payload = (text or "").encode()
        kind = ("revisit", 9) if i in (1, 3) else ("response", None)
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert found == want
