"""Web pages as WARC archives that can be read record by record.

Spark writes pages as whole-file gzip streams, which can only be read from the
start.  The normaliser inflates each such stream once and writes every record
again as a gzip member of its own, with an index of their offsets beside the
archive, so that a reader can open any record alone.  It takes archives of any
origin and size, holding one record in memory at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import let, sized
from basketry.llm.files import opened, replacing
from basketry.session import freeze

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"


def write_stream_archives(pages: DataFrame, out_dir: str, min_repeat_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html), each file one gzip stream.

    Of pages with equal payloads of at least ``min_repeat_bytes``, the one with
    the largest page_id is the response and the others only refer to it.  A null
    html is an empty payload, a null url is left out.
    """
    page = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", base32(F.sha1("html"))).withColumn("n", F.octet_length("html"))
    repeated = freeze(page.where(F.col("n") >= min_repeat_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
                      .where("copies > 1").select("digest", "first"))
    page = page.join(sized(repeated), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    page.select(F.concat(header, F.lit(END), block)).write.text(out_dir, compression="gzip", lineSep=END)


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: every five hexadecimal digits give four signs."""
    def sign(digest: Column, i: Column) -> Column:
        part = F.conv(F.substr(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        value = F.call_function("shiftright", part, 15 - 5 * F.pmod(i, F.lit(4))).bitwiseAND(F.lit(31))
        return F.substr(F.lit(BASE32), value + 1, F.lit(1))
    return let(hex_digest, lambda digest: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: sign(digest, i)), ""))


def normalise(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Rewrite every gzip archive in ``in_dir`` with one member per record; returns (archive, records).

    Each ``<archive>.warc.gz`` gets a ``<archive>.idx`` with a line per record:
    offset, length and record id, separated by tabs.  ``archive`` is the name of
    the file it was made from and a hash of its whole path, so that files of one
    name in several folders stay apart; ``in_dir`` may be a pattern for many folders.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            name = re.sub(r"(\.warc)?\.gz$", "", path.rpartition("/")[2])
            name = f"{name}-{hashlib.sha1(path.encode()).hexdigest()[:16]}"
            system, local = opened(path)
            offset, count = 0, 0
            with system.open_input_stream(local, compression=None) as raw, replacing(
                    f"{out_dir}/{name}.warc.gz") as out, replacing(f"{out_dir}/{name}.idx") as index:
                for fields, record in _records(gzip.GzipFile(fileobj=raw)):
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    index.write(f"{offset}\t{len(member)}\t{fields.get('warc-record-id', '')}\n".encode())
                    offset, count = offset + len(member), count + 1
            yield pa.record_batch([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(in_dir).select("path")
    # With a number, as adaptive execution would give these few short rows to one task.
    return freeze(files.repartitionByRange(max(1, files.count()), "path").mapInArrow(rewrite, "archive string, records long"))


def read_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every record of normalised archives, opened by its offset: what :func:`write_stream_archives` was given.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    ``payload`` (null for a revisit).  A payload that does not match its digest raises.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(start, 500).to_pylist():
                    if row["path"] != last:
                        last = row["path"]
                        system, local = opened(unquote(last))  # Spark gives the path of a row's file escaped
                        source = system.open_input_file(local)
                    rows.append(_page(gzip.decompress(source.read_at(row["length"], row["offset"]))))
                yield pa.RecordBatch.from_pylist(rows, PAGE)

    line = F.split("value", "\t")
    index = (spark.read.option("pathGlobFilter", "*.idx").text(archive_dir)
             .select(F.regexp_replace(F.col("_metadata.file_path"), r"\.idx$", ".warc.gz").alias("path"),
                     line[0].cast("long").alias("offset"), line[1].cast("long").alias("length")))
    archives = max(1, index.select("path").distinct().count())
    index = index.repartitionByRange(archives, "path", "offset").sortWithinPartitions("path", "offset")
    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long, payload binary")


PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and all bytes of each record in an inflated archive."""
    while line := stream.readline():
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = _fields(head[1:])
        size = int(fields["content-length"])
        body = stream.read(size)
        if len(body) < size or not head[0].startswith(b"WARC/"):
            raise ValueError("a web archive is cut short or has no record where one should begin")
        stream.read(len(END))
        yield fields, b"".join(head) + b"\r\n" + body + END.encode()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(record: bytes) -> dict:
    head, _, block = record[: -len(END)].partition(END.encode())
    http, _, payload = block.partition(END.encode())
    fields, http_fields = _fields(head.split(b"\r\n")[1:]), _fields(http.split(b"\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
    return {"page_id": number("warc-record-id"), "payload_bytes": int(http_fields["content-length"]),
            "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
            "payload": payload if whole else None}
