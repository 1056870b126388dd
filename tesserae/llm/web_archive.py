"""WARC records in ZIP packages, written and range-read by many tasks at once.

A package is a ZIP archive with two stored members: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.cdxj``
with the place of each record.  The reader parses the ZIP directory at the end
of a package, in its ZIP64 form too, finds both members, and then reads only
the byte ranges it needs.  Nothing is extracted and no package is read whole, so
one large package can be read by many tasks.

A payload of at least ``min_revisit_bytes`` that occurs several times is stored
once, in the response record with the largest id; the others are ``revisit``
records that refer to it.  Null payloads and addresses count as empty.
Repeated rows become repeated records.  Other columns aren't read.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.session import fresh_folder, materialize
from tesserae.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id bigint, record_type string, refers_to bigint, uri string, payload binary, digest string"
UNKNOWN_32, UNKNOWN_16 = 0xFFFFFFFF, 0xFFFF


def mark_revisits(records: DataFrame, min_revisit_bytes: int = 1000, salts: int = 16) -> DataFrame:
    """Add ``refers_to``: for a repeated payload, the largest ``record_id`` that has it, else null.

    Records with one payload are spread over ``salts`` groups, so that they need not meet.

    Takes and keeps ``record_id, uri, payload``; adds ``digest``, the payload's SHA-1 in hexadecimal.
    """
    filled = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumns(
        {
            "digest": F.sha1("payload"),
            "_content": F.sha2("payload", 256),
            "_salt": F.pmod(F.xxhash64("record_id", "uri"), F.lit(salts)).cast("int"),
        }
    )
    repeated = (
        filled.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("_content")
        .agg(F.max("record_id").alias("_stored"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select("_content", "_stored", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    )
    stored = F.when(F.col("_stored") != F.col("record_id"), F.col("_stored"))
    return filled.join(repeated, ["_content", "_salt"], "left").select(
        "record_id", "uri", "payload", "digest", stored.alias("refers_to")
    )


def _record(record_id: int, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", uri or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
        payload = b""
    content = block.encode() + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def write_packages(records: DataFrame, folder: str, package_bytes: int = 1 << 28) -> DataFrame:
    """Write the records of :func:`mark_revisits` below ``folder``; returns the packages' ``path``.

    Every attempt of a task writes files of its own, and only those of
    successful attempts are returned, so a lost executor leaves no half package
    among them.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            lines, at = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < package_bytes:
                        packed = gzip.compress(_record(*row, date), compresslevel=1, mtime=0)
                        data.write(packed)
                        place = {"url": row[1], "filename": DATA, "offset": at, "length": len(packed)}
                        lines.append(f"{row[0]} {date} {json.dumps(place)}\n")
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(lines))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    columns = records.select("record_id", "uri", "payload", "digest", "refers_to")
    return materialize(columns.mapInArrow(write, "path string"))


def package_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """First byte and length of each stored member, from the directory at the package's end."""
    size = file.size()
    tail_at = max(0, size - UNKNOWN_16 - 42)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, begin = struct.unpack_from("<HII", tail, end + 10)
    if UNKNOWN_16 == count or UNKNOWN_32 in (length, begin):
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, begin = struct.unpack("<QQQ", file.read_at(24, end64 + 32))
    directory, at, members = file.read_at(length, begin), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, stop = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra < stop:
            kind, field_size = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # 64-bit values, only of what did not fit
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", directory, extra + 4))
                plain, packed, header = (next(wide) if x == UNKNOWN_32 else x for x in (plain, packed, header))
            extra += 4 + field_size
        if method == zipfile.ZIP_STORED:
            name_size, local_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + name_size + local_extra, packed)
        at = stop + note_size
    return members


def _open(path: str) -> pa.NativeFile:
    store, inner = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    return store.open_input_file(inner)


def record_ranges(packages: DataFrame, range_bytes: int = 1 << 22) -> DataFrame:
    """Byte ranges ``path, begin, length`` of about ``range_bytes`` that hold whole records, from the indexes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with _open(path) as file:
                members = package_members(file)
                start, length = members[INDEX]
                places = [json.loads(line.split(b" ", 2)[2]) for line in file.read_at(length, start).splitlines()]
            ranges: list[list[int]] = []
            for place in places:
                begin = members[place["filename"]][0] + place["offset"]
                if ranges and sum(ranges[-1]) == begin and ranges[-1][1] < range_bytes:
                    ranges[-1][1] += place["length"]
                else:
                    ranges.append([begin, place["length"]])
            if ranges:
                begins, lengths = zip(*ranges)
                yield pa.RecordBatch.from_pydict({"path": [path] * len(ranges), "begin": begins, "length": lengths})

    return packages.select("path").mapInArrow(find, "path string, begin bigint, length bigint")


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    numbered = [re.fullmatch(r"<urn:record:(-?\d+)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    own, other = (int(found[1]) if found else None for found in numbered)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    return own, fields["WARC-Type"], other, fields.get("WARC-Target-URI"), None if revisit else payload, digest


def read_records(packages: DataFrame) -> DataFrame:
    """Records of packages, see :data:`RECORDS`; the payload of a revisit is null, as it is stored elsewhere."""
    schema = pa.schema(
        [("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("uri", pa.string()), ("payload", pa.binary()), ("digest", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, begin, length in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            with _open(path) as file:
                packed, records = file.read_at(length, begin), []
            while packed:
                member = zlib.decompressobj(wbits=31)
                records.append(_parse(member.decompress(packed)))
                packed = member.unused_data
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), schema)], schema=schema)

    ranges = record_ranges(packages)
    return ranges.repartition("path", "begin").mapInArrow(read, RECORDS)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the packages back and describe each page's record.

    Returns ``page_id, payload_bytes, payload_digest`` (of the full payload as
    it was read back), ``record_type`` and ``refers_to``.
    """
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")
    )
    packages = write_packages(mark_revisits(pages), fresh_folder(spark, "web-archive"))
    read = materialize(
        read_records(packages).select(
            "record_id",
            "record_type",
            "refers_to",
            F.octet_length("payload").cast("long").alias("bytes"),
            F.sha1("payload").alias("sha1"),
        )
    )
    stored = read.filter("record_type = 'response'").groupBy(F.col("record_id").alias("stored_id"))
    # Saved, so that nothing but the join needs its rows together and a hot payload's revisits can be split.
    full = materialize(stored.agg(F.max("bytes").alias("full_bytes"), F.max("sha1").alias("full_sha1")))
    return read.join(full, F.coalesce("refers_to", "record_id") == F.col("stored_id"), "left").select(
        F.col("record_id").alias("page_id"),
        F.coalesce("bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("sha1", "full_sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
