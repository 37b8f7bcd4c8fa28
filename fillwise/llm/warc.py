"""WARC archives as a Spark data source, written the same way every time.

``write_archive`` gives every page a record id hashed from its content, sorts
records by that id into shards of about equal size, and rolls files by their
compressed size; the same pages give the same files wherever they are written.
Headers, lengths and digests are made anew from the payload. Of equal long
payloads one page keeps the payload and the others refer to it.

Tasks write under temporary names. When all have finished, the files of
successful attempts get their final names and a manifest lists them; readers
follow the manifest, so an unfinished or repeated attempt is never read.
Archives can lie on any storage that pyarrow opens: shared folders, HDFS, S3
or Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from fillwise.llm.frames import written

#: Payloads shorter than this are always stored.
LEAST_REVISIT_BYTES = 1000
#: Payload bytes of a shard, and the compressed size at which a file is full.
SHARD_BYTES = 32 << 20
ROLL_BYTES = 32 << 20
#: The date in every record, so that archives do not depend on the clock.
DATE = "2000-01-01T00:00:00Z"

MANIFEST = "manifest.json"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, file string, payload binary"
)


@dataclass
class _Written(WriterCommitMessage):
    files: list[dict]


@dataclass
class _File(InputPartition):
    name: str


def _header(lines: list[tuple[str, object]]) -> bytes:
    text = "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)
    return text.encode()


def _one_line(url: str) -> str:
    """A URL that cannot end its header line; other characters stay."""
    return url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") if any(c in url for c in "\r\n") else url


def _labelled(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(page: dict, record_id: uuid.UUID) -> bytes:
    """One WARC record for a page: page_id, url, payload, payload_bytes, digest, refers_to."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    block = b"HTTP/1.1 200 OK\r\n" + _header(
        [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", page["payload_bytes"])]
    )
    block += b"\r\n" + payload
    head = _header(
        [
            ("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<urn:uuid:{record_id}>"),
            ("WARC-Date", DATE),
            ("WARC-Target-URI", None if page["url"] is None else _one_line(page["url"])),
            ("WARC-Profile", _REVISIT if revisit else None),
            ("WARC-Payload-Digest", _labelled(bytes.fromhex(page["digest"]))),
            ("WARC-Block-Digest", _labelled(hashlib.sha1(block).digest())),
            ("Page-ID", page["page_id"]),
            ("Refers-To-Page-ID", page["refers_to"]),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", len(block)),
        ]
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, roll_bytes: int) -> None:
        self.path, self.roll_bytes = path, roll_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        files: list[dict] = []
        out = None
        last, again = None, 0
        for batch in iterator:
            for at in range(batch.num_rows):
                page = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if out is None or files[-1]["shard"] != page["shard"] or files[-1]["bytes"] >= self.roll_bytes:
                    if out is not None:
                        out.close()
                    place = files[-1]["place"] + 1 if files and files[-1]["shard"] == page["shard"] else 0
                    name = f"part-{page['shard']:06d}-{place:05d}.warc.gz"
                    temporary = f".{name}.{uuid.uuid4().hex}"
                    files.append(
                        {"shard": page["shard"], "place": place, "name": name, "temporary": temporary, "records": 0, "bytes": 0}
                    )
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                # Repeated pages hash alike; their record ids count on.
                again = again + 1 if page["record_id"] == last else 0
                last = page["record_id"]
                number = (int(last, 16) + again) % (1 << 128)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(page, uuid.UUID(int=number))) + packer.flush()
                out.write(data)
                files[-1]["records"] += 1
                files[-1]["bytes"] += len(data)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        files = sorted((f for m in messages if m for f in m.files), key=lambda f: f["name"])
        store.create_dir(root)
        for file in files:
            store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
        manifest = [{k: f[k] for k in ("name", "records", "bytes")} for f in files]
        temporary = f"{root}/.{MANIFEST}.{uuid.uuid4().hex}"
        with store.open_output_stream(temporary) as out:
            out.write(json.dumps(manifest, indent=1).encode())
        store.move(temporary, f"{root}/{MANIFEST}")

    def abort(self, messages: list[_Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for file in message.files if message else []:
                store.delete_file(f"{root}/{file['temporary']}")


class _Reader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool) -> None:
        self.path, self.with_payload = path, with_payload

    def partitions(self) -> list[_File]:
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{root}/{MANIFEST}") as file:
            return [_File(f["name"]) for f in json.loads(file.read())] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.name:
            return
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{root}/{partition.name}", compression=None) as packed:
            with gzip.GzipFile(fileobj=packed) as file:
                yield from self._records(file, partition.name)

    def _records(self, file: gzip.GzipFile, name: str) -> Iterator[tuple]:
        while version := file.readline():
            if version != b"WARC/1.1\r\n":
                raise ValueError(f"{name}: not a WARC record: {version[:40]!r}")
            head: dict[str, str] = {}
            while (line := file.readline()) != b"\r\n":
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                head[key] = value
            block = file.read(int(head["Content-Length"]))
            file.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = head["WARC-Type"] == "revisit"
            if revisit:
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = base64.b32decode(head["WARC-Payload-Digest"].partition(":")[2]).hex()
            else:
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            number = {k: int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID")}
            yield (
                number["Page-ID"],
                head.get("WARC-Target-URI"),
                size,
                digest,
                head["WARC-Type"],
                number["Refers-To-Page-ID"],
                name,
                payload if self.with_payload and not revisit else None,
            )


class WarcSource(DataSource):
    """Format ``warc``; options: path, rollBytes (writing), payload (reading, ``false`` leaves it out)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"], int(self.options.get("rollbytes", ROLL_BYTES)))

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payload", "true") != "false")


def write_archive(pages: DataFrame, path: str, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into the new folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal
    payloads of at least 1000 bytes, the one with the largest id holds the
    payload and the others revisit it; rows that share this id all hold it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")
    )
    # Written, so that the join below knows how small the table of repeats is.
    holders = written(
        sized.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1 and holder is not null")
        .drop("n"),
        "payload-holders",
    )
    total = sized.agg(F.sum(F.col("size") + 500)).first()[0] or 0
    shards = max(1, -(-int(total) // shard_bytes))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    identity = F.to_json(F.struct("page_id", "url", "digest"))
    records = sized.join(holders, "digest", "left").select(
        "page_id",
        "url",
        "digest",
        F.col("size").cast("long").alias("payload_bytes"),
        refers_to.alias("refers_to"),
        F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        F.substring(F.sha2(identity, 256), 1, 32).alias("record_id"),
    )
    leading = F.conv(F.substring("record_id", 1, 8), 16, 10).cast("long")
    pages.sparkSession.dataSource.register(WarcSource)
    (
        records.withColumn("shard", F.shiftright(leading * shards, 32).cast("int"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "record_id")
        .write.format("warc")
        .option("rollBytes", roll_bytes)
        .mode("append")
        .save(path)
    )


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of an archive, each with its payload's length and digest, taken anew from stored payloads."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
