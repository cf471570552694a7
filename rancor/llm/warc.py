"""Write web pages to Zstandard-compressed WARC archives and read such archives back.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame for each record, so records can be read on their own. An
empty skippable frame stands between records; every reader passes over it.

A page whose payload equals that of another page is stored as a ``revisit`` that
names the other record in place of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rancor.llm.common import stored

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame. All its bytes are ASCII, so Spark's text writer can put it after each record.
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_FRAMES[0], 0).decode("ascii")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, refers_to long, url string, payload binary, payload_digest string")


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    revisit = not pd.isna(refers_to)
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{int(refers_to)}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:  # too few or too small samples to train on: use them as they are
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size].ljust(8, b" "), zstandard.DICT_TYPE_RAWCONTENT)


def _frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The dictionary frame, then a frame for each page of one archive."""
    compressor = None
    for batch in batches:
        records = [_record(*row) for row in batch[["page_id", "url", "payload", "digest", "refers_to"]].itertuples(
            index=False, name=None)]
        if not records:
            continue
        frames = []
        if compressor is None:
            dictionary = _dictionary([r[:8192] for r in records[:500]], 16_384)
            content = dictionary.as_bytes()
            frames.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        yield pd.DataFrame({"frame": frames + [compressor.compress(r) for r in records]})


def deal_to_archives(rows: DataFrame, revisits: DataFrame, n_archives: int) -> DataFrame:
    """``rows`` with their ``refers_to``, in one partition for each archive.

    Revisits travel as rows of their own and meet their page there, so that payloads are shuffled once.
    """
    own = Window.partitionBy("page_id")
    both = rows.withColumn("is_page", F.lit(True)).unionByName(revisits, allowMissingColumns=True)
    return (both.repartition(n_archives, "page_id").withColumn("refers_to", F.max("refers_to").over(own))
            .filter("is_page").drop("is_page"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, page_id: str = "page_id",
                   url: str = "url", html: str = "html", pages_per_archive: int = 20_000) -> None:
    """Write a record for each page into archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is the response and the others revisit it. Null pages have an
    empty payload. Ids are expected to be unique.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("page_id", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("digest")),
                     "warc-digests")
    same = (digests.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    revisits = (digests.filter(F.col("bytes") >= min_revisit_bytes).join(same, "digest")
                .filter("page_id != refers_to").select("page_id", "refers_to").distinct())
    n_archives = max(1, -(-digests.count() // pages_per_archive), digests.rdd.getNumPartitions())
    (deal_to_archives(rows.withColumn("digest", F.sha1("payload")), revisits, n_archives)
     .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
     .mapInPandas(_frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def _parse(record: bytes) -> tuple:
    """One record's fields; raises ValueError where headers, lengths or the digest don't fit."""
    head, separator, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not separator or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: content is not {length} bytes long")
    payload = rest[:length].partition(b"\r\n\r\n")[2]
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = headers["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't fit its digest")
    number = re.compile(r"<urn:page:(-?\d+)>")
    own, other = (number.fullmatch(headers.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(own[1]) if own else None, kind, int(other[1]) if other else None,
            headers.get("WARC-Target-URI"), payload if kind == "response" else None, digest)


def archive_records(content: bytes) -> Iterator[bytes]:
    """The records of one archive: its leading dictionary frame, then a frame for each record."""
    view, at, dictionary = memoryview(content), 0, None
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_FRAMES:
            if magic == DICTIONARY_FRAME and at == 0:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        one, parts = decompressor.decompressobj(), []
        while not one.eof:
            if at >= len(view):
                raise ValueError("archive ends within a frame")
            fed = view[at:at + 16_384]  # what follows the frame is handed back, so feed little at a time
            parts.append(one.decompress(fed))
            at += len(fed) - len(one.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``; a damaged record fails the job.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload``
    (null for revisits) and ``payload_digest`` in hexadecimal.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in archive_records(content):
                    rows.append(_parse(record))
                    if len(rows) == 500:
                        yield _table(rows)
                        rows = []
                yield _table(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORDS)


def _table(rows: list[tuple]) -> pd.DataFrame:
    columns = ["page_id", "record_type", "refers_to", "url", "payload", "payload_digest"]
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
