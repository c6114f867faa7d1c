"""Web archives: write WARC files with an index, and read selected records by byte range.

Records are compressed one by one, so each can be read alone. The index says
where each record lies; it is written with the archive and is what readers
start from. Archives lie on storage that every executor reaches, named by a
URI that pyarrow opens (file, hdfs, s3, gs).
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged
from marketlake.session import run_folder

SMALLEST_REVISIT = 100  # bytes; smaller payloads are stored again
RANGE_BYTES = 8 << 20  # most bytes read at once
GAP_BYTES = 64 << 10  # unselected bytes read through rather than skipped
DATE = "1970-01-01T00:00:00Z"  # of records whose time is not known
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string"
RECORDS = "record_id string, record_type string, refers_to string, url string, digest string, payload_bytes long, payload binary"


def _record_id(key: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{key}')}>"


def _clean(value: str | None) -> str:
    """A header value: line ends in a URL would begin a new header."""
    return "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in value or "")


def _record(key: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(key), "WARC-Date": DATE,
        "WARC-Target-URI": _clean(url), "WARC-Payload-Digest": f"sha256:{digest}", "X-Page-ID": _clean(key),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page-ID": _clean(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def write_archive(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page and return the index: file, offset, length, url and digest of each record.

    Of pages with equal payloads of at least SMALLEST_REVISIT bytes the one
    with the smallest ``key`` is stored and the others refer to it. Null html
    is an empty payload. Repeated rows with that smallest ``key`` are each
    stored. A task writes its own file under a new name, so a task that runs
    again leaves at most a file that no index entry names.
    """
    folder = folder or run_folder(pages.sparkSession, "archive")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.length("payload") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    records = rows.join(shared, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "payload", "digest",
        F.when(F.col("key") != F.col("first"), F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            lengths = []
            for row in batch.itertuples(index=False):
                refers_to = row.refers_to if isinstance(row.refers_to, str) else None
                data = _record(row.key or "", row.url, bytes(row.payload), row.digest, refers_to)
                out.write(data)
                lengths.append(len(data))
            index = pd.DataFrame({"file": f"{folder}/{name}", "length": lengths, "url": batch["url"], "digest": batch["digest"]})
            index.insert(1, "offset", offset + index["length"].cumsum() - index["length"])
            offset += sum(lengths)
            yield index
        if out is not None:
            out.close()

    return staged(records.mapInPandas(write, INDEX), "archive-index")


def _parsed(data: bytes) -> dict:
    record = gzip.decompress(data)
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(":")[1]) for line in http.decode().split("\r\n") if line.lower().startswith("content-length:"))
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = headers["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": headers["X-Page-ID"], "record_type": headers["WARC-Type"], "refers_to": headers.get("X-Refers-To-Page-ID"),
        "url": headers["WARC-Target-URI"], "digest": digest, "payload_bytes": size, "payload": payload if stored else None,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (any selection of an archive's index) names, checking their digests.

    Selected records are sorted by place and read in few ranges: neighbours
    are read together across gaps of at most GAP_BYTES. ``payload`` is null for
    revisits; ``payload_bytes`` and ``digest`` always describe the full payload.
    """
    stretch = F.floor(F.col("offset") / RANGE_BYTES)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = list(batch[["file", "offset", "length"]].itertuples(index=False, name=None))
            at = 0
            while at < len(places):
                file, start, length = places[at]
                end, until = start + length, at + 1
                while (until < len(places) and places[until][0] == file and 0 <= places[until][1] - end <= GAP_BYTES
                       and places[until][1] + places[until][2] - start <= RANGE_BYTES):
                    end, until = places[until][1] + places[until][2], until + 1
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                yield pd.DataFrame([_parsed(data[o - start:o - start + n]) for _, o, n in places[at:until]])
                at = until

    size = index.agg(F.sum("length")).first()[0] or 0
    ordered = index.select("file", "offset", "length").repartition(1 + size // RANGE_BYTES, "file", stretch).sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORDS)
