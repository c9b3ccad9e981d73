"""Web archives (WARC) whose records are compressed one by one with a shared dictionary.

A dictionary is trained on a sample of the records.  Each archive file starts
with a skippable Zstandard frame that holds it, followed by one compressed frame per
record, so that any record can be read alone.  Spark's text writer
commits the files: a record is a "line" of bytes, and the line separator is an
empty skippable frame, which every Zstandard reader passes over.  Lost tasks
are therefore repeated, and archives can lie in any store that Spark writes to.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import bounded_sample

#: A frame of this kind holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, which happens to be plain ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Payloads from this size on are stored once.
SHARED_FROM = 100
DICTIONARY, SAMPLED, BLOCK = 1 << 17, 1000, 8192
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """What each page's record says: payload, digest, and the record that it revisits.

    Of pages with equal payloads of ``SHARED_FROM`` bytes or more, the one with the smallest key keeps the payload.
    NULL html is an empty payload.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = (
        rows.where(F.col("size") >= SHARED_FROM).groupBy(F.col("digest").alias("same"))
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(firsts, F.col("digest") == F.col("same"), "left")
    revisits = F.col("id") != F.col("first")
    name = F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id")
    return rows.select(name, "url", F.when(~F.coalesce(revisits, F.lit(False)), F.col("payload")).alias("payload"), "size", "digest", F.when(revisits, F.col("first").cast("string")).alias("refers_to"))


def _record(row, date: str) -> bytes:
    body = b"" if row.payload is None else HTTP + bytes(row.payload)
    fields = {
        "WARC-Type": "response" if row.payload is not None else "revisit",
        "WARC-Record-ID": f"<urn:record:{row.id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in row.url or "" if c >= " "),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if row.payload is None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<urn:record:{row.refers_to}>",
            "X-Payload-Length": str(row.size),
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + body + b"\r\n\r\n"


def write(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", key: str = "page_id") -> None:
    """Write one record per page into new archive files under ``path``, one file per partition.

    The dictionary comes from one block of about ``SAMPLED`` payloads, chosen by a hash of the key.
    """
    at = F.pmod(F.xxhash64(key), F.greatest((F.octet_length("html") / BLOCK).cast("long"), F.lit(1))) * BLOCK
    blocks = bounded_sample(pages.where("html <> ''").select(key, "html", F.lit(1).alias("one")), "one", key, SAMPLED)
    blocks = blocks.select(F.substring(F.col("html").cast("binary"), (at + 1).cast("int"), F.lit(BLOCK)).alias("b"))
    samples = [bytes(r.b) for r in blocks.orderBy("b").collect()]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few records to train on
        dictionary = b""

    def framed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        pack = zstandard.ZstdCompressor(level=3, **shared).compress
        yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]})
        for part in parts:
            yield pd.DataFrame({"frame": [pack(_record(row, date)) for row in part.itertuples(index=False)]})

    frames = records(pages, key).mapInPandas(framed, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read(archives: DataFrame, key_type: str = "long") -> DataFrame:
    """Records of archive files, given as rows with their ``content``.

    Returns ``id``, ``url``, ``record_type``, ``payload`` (NULL for revisits), and ``payload_bytes`` and
    ``payload_digest``, which come from the stored bytes or, for revisits, from the record's fields.
    """

    def parsed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for content in part["content"]:
                rows, held = [], 0
                for row in _parse(bytes(content)):
                    rows.append(row)
                    held += len(row[3] or b"")
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    names = ["id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    found = archives.select("content").mapInPandas(
        parsed, "id string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string"
    )
    return found.withColumns({c: F.col(c).try_cast(key_type) for c in ("id", "refers_to")})


def _parse(content: bytes) -> Iterator[tuple]:
    kind, size = struct.unpack_from("<II", content)
    shared = {"dict_data": zstandard.ZstdCompressionDict(content[8 : 8 + size])} if kind == DICTIONARY_FRAME and size else {}
    frames = zstandard.ZstdDecompressor(**shared).stream_reader(content[8 + size :], read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        body = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        name = lambda field: fields[field][len("<urn:record:") : -1] if field in fields else None
        payload = body.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
        yield (
            name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], payload,
            int(fields["X-Payload-Length"]) if payload is None else len(payload),
            fields["WARC-Payload-Digest"].removeprefix("sha256:") if payload is None else hashlib.sha256(payload).hexdigest(),
            name("WARC-Refers-To"),
        )
