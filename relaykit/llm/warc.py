"""Web archives: writing pages as WARC records and reading them back.

An archive is a row of gzip members, one per record. The reader takes a file from
start to end, inflates it in small steps, frames each record by its content length
and checks the payload digest, so it never holds more than one record. A page whose
payload another page already has is stored as a revisit of it, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm.common import stored, use_small_batches
from relaykit.session import job_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
STEP = 1 << 16


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member. A page without an id gets a random record id. A revisit keeps the HTTP header, which says
    how long the payload is, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {f'<{uuid.uuid4().urn}>' if page_id is None else RECORD_ID.format(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {RECORD_ID.format(refers_to)}", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(headers).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a file, one after another."""
    inflater, parts, data = zlib.decompressobj(31), [], b""
    while data := data or stream.read(STEP):
        parts.append(inflater.decompress(data))
        data = b""
        if inflater.eof:
            yield b"".join(parts)
            inflater, parts, data = zlib.decompressobj(31), [], inflater.unused_data
    if any(parts):
        raise ValueError("the archive ends within a record")


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers, by lower-case name, and its block."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(headers["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length differs from its content length")
    return headers, rest[:length]


def read_record(member: bytes) -> tuple[int | None, str, int, str, str, int | None]:
    """``(page_id, url, payload_bytes, payload_digest, record_type, refers_to)`` of a
    record. A response whose payload does not match its digest is an error."""
    headers, block = parse(member)
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
    before, after = RECORD_ID.split("{}")
    number = lambda name: int(at[len(before) : -len(after)]) if (at := headers.get(name, "")).startswith(before) else None
    return number("warc-record-id"), headers["warc-target-uri"], size, digest, headers["warc-type"], number("warc-refers-to")


def revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """The pages whose payload a page with a smaller id has: ``id``, ``refers_to``."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    keys = stored(
        pages.filter(F.octet_length(payload) >= least_bytes).select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest")),
        "payload-digests",
    )
    first = keys.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    return keys.join(first, "digest").filter("id > refers_to").select("id", "refers_to")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Writes a record for every page to new archives in ``folder`` and returns their
    paths. Null payloads are empty. Payloads of at least ``least_bytes`` are stored
    once, with the smallest page id; a page without an id is stored whole. An archive is
    closed at ``file_bytes``.

    ``folder`` is a path or address that all executors can write to. Every attempt of a
    task writes files of its own. The returned paths name those of the attempts that
    count; a lost attempt's files may stay in the folder and belong to no archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    use_small_batches(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    marked = rows.join(stored(revisits(pages, id_col, payload_col, least_bytes), "revisits"), "id", "left")
    # pandas would turn integers beside a null into floating-point numbers
    marked = marked.select(F.col("id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        task, out, number, size = TaskContext.get(), None, 0, 0
        name = lambda: f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:05d}.warc.gz"

        def close() -> pd.DataFrame:
            out.close()
            files.move(draft, f"{root}/{name()}")
            return pd.DataFrame({"path": [f"{folder}/{name()}"]})

        for batch in batches:
            for page, url, payload, first in zip(batch["id"], batch["url"], batch["payload"], batch["refers_to"]):
                if out is None:
                    draft = f"{root}/.{uuid.uuid4().hex}.draft"
                    out, size = files.open_output_stream(draft, compression=None), 0
                data = record(page, url, (payload or "").encode("utf-8", "replace"), first, date)
                out.write(data)
                size += len(data)
                if size >= file_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    return stored(marked.mapInPandas(write, "path string"), "archive-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, one archive per task."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            columns = dict(zip(names, zip(*rows) if rows else [()] * len(names)))
            whole = {name: pd.array(columns[name], dtype="Int64") for name in ("page_id", "refers_to")}
            return pd.DataFrame(columns | whole)

        for batch in batches:
            for path in batch["path"]:
                files, at = fs.FileSystem.from_uri(path)
                with files.open_input_stream(at, compression=None) as stream:
                    rows = []
                    for member in members(stream):
                        rows.append(read_record(member))
                        if len(rows) == 10_000:
                            yield frame(rows)
                            rows = []
                    yield frame(rows)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records as read back from the archives."""
    folder = job_folder(spark, "page-archives")
    address = folder if "://" in folder else folder.replace("file:", "file://", 1) if folder.startswith("file:") else f"file://{folder}"
    paths = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), address)
    return read_archives(paths).drop("url")
