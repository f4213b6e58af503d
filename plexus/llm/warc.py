"""Web archives (WARC): a writer, and a reader that splits archives between tasks.

An archive is a series of gzip members, one a record, so reading can begin at
any of them. A reading task gets a range of bytes. It looks for the gzip magic
number, accepts a place where a WARC header decodes, and owns the records that
start inside its range, even if they end beyond it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.session import materialize, run_folder

MAGIC = b"\x1f\x8b\x08"
PIECE = 16384
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, " \
         "payload_length long, payload binary"


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a URI, with the names that Hadoop has for them: ``file:/path`` and ``s3a://``."""
    uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri))
    return pyarrow.fs.FileSystem.from_uri(uri)


def encode_record(record_id: str, record_type: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One gzip member. A revisit has the HTTP headers of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if record_type == "response" else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if uri is not None:
        head.append("WARC-Target-URI: " + "".join(c for c in uri if c.isprintable()))
    if record_type == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{refers_to}>")
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n", 6, mtime=0)


def decode_record(raw: bytes) -> tuple:
    """The columns of ``RECORD`` from an uncompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    length = next((int(x[15:]) for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")), len(payload))
    revisit = fields.get("warc-type") == "revisit"
    refers = fields.get("warc-refers-to")
    return (
        fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), fields.get("warc-target-uri"),
        refers and refers.strip("<>"), fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        length, None if revisit else payload,
    )


def write_archives(records: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one archive a task; ``path`` and ``bytes`` of each.

    ``records`` has ``record_id``, ``record_type``, ``uri``, ``refers_to`` and
    ``payload``. A repeated task writes a new file, and only files of tasks that
    succeeded are in the result, so a lost executor leaves no double records.
    """
    folder = folder or run_folder(records.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, written = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    files, local = _open(path)
                    files.create_dir(local.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(local, compression=None)
                member = encode_record(row.record_id, row.record_type, row.uri, row.refers_to, bytes(row.payload))
                out.write(member)
                written += len(member)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [written]})

    wanted = records.select("record_id", "record_type", "uri", "refers_to", "payload")
    return materialize(wanted.mapInPandas(write, "path string, bytes long"), "archive-list")


def records_in_range(file, start: int, end: int) -> Iterator[tuple]:
    """Records of an open file whose gzip member starts at ``start`` or later, but before ``end``."""
    file.seek(start)
    data = bytearray(file.read(end - start + len(MAGIC)))
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        member, found, place = zlib.decompressobj(31), [], at
        while not member.eof:
            if place >= len(data):
                data += file.read(1 << 20)
            piece = bytes(data[place : place + PIECE])
            try:
                found.append(member.decompress(piece))
            except zlib.error:
                break
            place += len(piece)
            if not piece or len(found) == 1 and not found[0].startswith(b"WARC/"[: len(found[0])]):
                break
        raw = b"".join(found)
        if member.eof and raw.startswith(b"WARC/"):
            yield decode_record(raw)
            at = data.find(MAGIC, place - len(member.unused_data))
        else:
            at = data.find(MAGIC, at + 1)
        if at < 0 and len(data) < end - start:
            return


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """The records of all archives, given as ``path`` and ``bytes``, in ranges of ``split_bytes``.

    A record that is cut off or damaged is passed over, and reading goes on at
    the next one. ``payload`` is null for revisits.
    """
    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for path, size, start in batch.itertuples(index=False):
                files, local = _open(path)
                rows, held = [], 0
                with files.open_input_file(local) as file:
                    for row in records_in_range(file, start, min(size, start + split_bytes)):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > split_bytes:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return ranges.mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, *, revisit_bytes: int = 1000, folder: str | None = None) -> DataFrame:
    """Archive web pages and return ``path`` and ``bytes`` of the archives.

    Of the pages with one payload of at least ``revisit_bytes`` bytes, that
    with the largest ``page_id`` is stored; the others refer to it. Smaller
    payloads are always stored. A null page counts as empty. Rows that repeat a
    ``page_id`` with its payload are all stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    large = F.length("payload") >= revisit_bytes
    # Small pages get a key of their own, which spreads them over all tasks and matches nothing.
    own = F.concat_ws(":", F.lit("small"), "page_id", "url")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.when(large, F.sha2("payload", 256)).otherwise(own))
    slim = pages.select("page_id", payload.alias("payload")).where(large).select("page_id", F.sha2("payload", 256).alias("digest"))
    kept = slim.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    revisit = F.coalesce(F.col("kept") > F.col("page_id"), F.lit(False))
    return write_archives(
        hashed.join(kept, "digest", "left").select(
            F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"),
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            F.col("url").alias("uri"), F.when(revisit, name("kept")).alias("refers_to"), "payload",
        ),
        folder,
    )
