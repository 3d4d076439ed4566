"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as records of gzip-compressed archives. The index holds one line for each capture,
sorted by the address with its host reversed, so that a site's pages stand together. Lines are kept
in compressed blocks; a sparse directory has the first key of each. To find a capture, the directory
is searched by halving, one block is read and searched likewise, and then just the record's bytes.

Every task writes files of its own under new names and reports what is in them. Files of a task that
was lost or ran twice are in no index and do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import run_folder, stage_table

#: Captures in an index block.
BLOCK_LINES = 2000
#: Archive bytes for a reading task: at most, and at least while there are fewer tasks than cores.
READ_BYTES = (64 << 20, 1 << 20)
_CAPTURES = "capture_key string, file string, offset long, length long"
_RECORDS = ("capture_key string, page_id long, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string, payload binary")


def _file_system(path: str):
    """The store that a folder is in, and the folder's name there."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return FileSystem.from_uri(path if "://" in path else f"file://{path}")


def capture_key(url: str | None, page_id: int | None) -> str:
    """The sort key of a capture: reversed host, path and query, then the page.

    ``http://www.Example.com:80/a?b#c`` gives ``com,example,www)/a?b``.
    """
    scheme, found, rest = (url or "").strip().partition("://")
    rest = (rest if found else scheme).partition("#")[0]
    cut = min((p for p in map(rest.find, "/?") if p >= 0), default=len(rest))
    host, path = rest[:cut].rpartition("@")[2].lower(), rest[cut:]
    name, _, port = host.partition(":")
    port = "" if port in ("", "80", "443") else f":{port}"
    key = f"{','.join(reversed(name.split('.')))}{port}){path if path.startswith('/') else '/' + path}"
    return f"{'%20'.join(key.split())} {'-' if page_id is None else page_id}"


def _record(page_id, url, kind, refers_to, payload: bytes, digest: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http + (payload if kind == "response" else b"")
    target = "%20".join((url or "about:blank").split())
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields, HTTP header fields and payload of one record."""
    fields = lambda part: {k.lower(): v.strip() for k, _, v in
                           (line.partition(":") for line in part.decode().split("\r\n")[1:])}
    head, _, rest = data.partition(b"\r\n\r\n")
    head = fields(head)
    http, _, payload = rest[:int(head["content-length"])].partition(b"\r\n\r\n")
    return head, fields(http), payload


def _write_records(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _file_system(folder)
        file, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            lines = []
            for page_id, url, html, refers_to, digest in frame.itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                if out is None:
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                kind = "response" if refers_to is None else "revisit"
                data = gzip.compress(_record(page_id, url, kind, refers_to, (html or "").encode(), digest), 5, mtime=0)
                out.write(data)
                lines.append((capture_key(url, page_id), file, at, len(data)))
                at += len(data)
            yield pd.DataFrame(lines, columns=["capture_key", "file", "offset", "length"])
        if out is not None:
            out.close()
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages (page_id, url, html)``; returns the captures.

    Of pages with equal payloads of ``least_bytes`` and more, the one with the largest ``page_id`` is
    a response and the others are revisits of it. A null html is an empty payload. Rows that repeat
    the largest id are responses too, and so are rows without an id. Other columns are ignored.
    """
    store, root = _file_system(folder)
    store.create_dir(root, recursive=True)
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html",
                         F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    known = pages.where(F.col("page_id").isNotNull() & (F.col("size") >= least_bytes)).select("page_id", "digest")
    last = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    revisits = (known.distinct().join(last.where("first < refers_to"), "digest")
                .where("page_id < refers_to").select("page_id", "digest", "refers_to"))
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to", "digest")
    return stage_table(rows.mapInPandas(_write_records(folder), _CAPTURES), "warc")


def _write_blocks(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _file_system(folder)
        file, at, directory, lines, last, archived = f"{uuid.uuid4().hex}.idx", 0, [], [], None, 0
        out = None

        def close_block():
            nonlocal at, lines
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            out.write(data)
            directory.append((lines[0].rsplit(" ", 3)[0], at, len(data)))
            at, lines = at + len(data), []

        for frame in frames:
            for row in frame.itertuples(index=False):
                out = out or store.open_output_stream(f"{root}/{file}", compression=None)
                lines.append(" ".join(map(str, row)))
                last, archived = row[0], archived + row[3]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield pd.DataFrame([(directory[0][0], last, file, at, len(data), archived)],
                               columns=["first_key", "last_key", "file", "offset", "length", "archived"])
    return run


def write_index(captures: DataFrame, folder: str) -> None:
    """Writes the index of ``captures`` beside the archives, in files of consecutive keys."""
    ranges = captures.repartitionByRange(F.col("capture_key"), F.col("file"), F.col("offset"))
    files = ranges.sortWithinPartitions("capture_key", "file", "offset").mapInPandas(
        _write_blocks(folder), "first_key string, last_key string, file string, offset long, length long, archived long")
    files.write.parquet(f"{folder}/index-files")


class CaptureIndex:
    """Finds captures by key; keeps the directory and the block that it read last."""

    def __init__(self, folder: str, files: list[tuple]):
        self.store, self.root = _file_system(folder)
        self.files, self.lasts = files, [f[1] for f in files]
        self.directory = self.block = self.open_file = (None, None)

    def read(self, file: str, offset: int, length: int) -> bytes:
        if self.open_file[0] != file:
            self.open_file = file, self.store.open_input_file(f"{self.root}/{file}")
        self.open_file[1].seek(offset)
        return self.open_file[1].read(length)

    def _lines(self, file: tuple, at: int) -> tuple[list[str], list[list[str]]]:
        name, (_, offset, length) = file[2], self.directory[1][at]
        if self.block[0] != (name, at):
            lines = [x.rsplit(" ", 3) for x in gzip.decompress(self.read(name, offset, length)).decode().split("\n")]
            self.block = (name, at), ([x[0] for x in lines], lines)
        return self.block[1]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Archive, offset and length of each capture with this key."""
        from bisect import bisect_left

        for file in self.files[bisect_left(self.lasts, key):]:
            if file[0] > key:
                return
            if self.directory[0] != file[2]:
                self.directory = file[2], json.loads(zlib.decompress(self.read(*file[2:])))
            firsts = [d[0] for d in self.directory[1]]
            for at in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                keys, lines = self._lines(file, at)
                for _, name, offset, length in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                    yield name, int(offset), int(length)


def _read_records(folder: str, files: list[tuple]):
    page = lambda field: int(field[10:-1]) if field and field != "<urn:page:>" else None

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, archives = CaptureIndex(folder, files), CaptureIndex(folder, files)
        for frame in frames:
            for start in range(0, len(frame), 500):
                out = []
                for key in frame["capture_key"][start:start + 500]:
                    for place in index.find(key):
                        head, http, payload = parse_record(gzip.decompress(archives.read(*place)))
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        if head["warc-type"] == "revisit":
                            payload = None
                        else:
                            own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                            if own != digest:
                                raise ValueError(f"{place}: the payload doesn't have its digest")
                        out.append((key, page(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"],
                                    page(head.get("warc-refers-to")), int(http["content-length"]), digest, payload))
                frame_out = pd.DataFrame(out, columns=[c.split()[0] for c in _RECORDS.split(", ")])
                yield frame_out.astype({"page_id": "Int64", "refers_to": "Int64"})
    return run


def read_captures(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The records of all captures whose ``capture_key`` is in ``wanted``.

    The keys are dealt out by range, so a task reads neighbouring blocks, each once; there are as many
    tasks as the size of the archives asks for. Keys that the index doesn't have give no row. A revisit
    has no payload of its own (null), see ``resolve_revisits``. The driver sees one row for each index file.
    """
    rows = spark.read.parquet(f"{folder}/index-files").orderBy("first_key", "last_key").collect()
    most, least = READ_BYTES
    archived = sum(r.archived for r in rows)
    tasks = archived // min(most, max(least, archived // spark.sparkContext.defaultParallelism)) + 1
    keys = (wanted.select("capture_key").distinct().repartitionByRange(tasks, "capture_key")
            .sortWithinPartitions("capture_key"))
    return keys.mapInPandas(_read_records(folder, [tuple(r)[:5] for r in rows]), _RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with the size and payload of each revisit taken from the response that it refers to.

    The response must be among ``records`` and have the revisit's digest; a revisit without one gets null
    for both. ``records`` may lack ``payload``, and is read three times.
    """
    found = [c for c in ("payload_bytes", "payload") if c in records.columns]
    revisits, responses = (records.where(f"record_type {sign} 'revisit'") for sign in ("=", "<>"))
    # Written first, so that the join can split a response that very many pages refer to.
    originals = stage_table(
        responses.join(revisits.select(F.col("refers_to").alias("page_id"), "payload_digest").distinct(),
                       ["page_id", "payload_digest"], "left_semi")
        .select(F.col("page_id").alias("refers_to"), "payload_digest", *found)
        .dropDuplicates(["refers_to", "payload_digest"]), "warc")
    resolved = revisits.drop(*found).join(originals, ["refers_to", "payload_digest"], "left")
    return responses.unionByName(resolved.select(*records.columns))


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives and reads each back through the index."""
    pages, folder = spark.read.parquet(f"{tables_dir}/pages.parquet"), f"{run_folder(spark, 'warc')}/archive"
    write_index(write_archives(pages, folder), folder)
    key = F.pandas_udf(lambda url, page: pd.Series(
        [capture_key(u, None if pd.isna(p) else int(p)) for u, p in zip(url, page)]), "string")
    found = read_captures(spark, folder, pages.select(key("url", F.col("page_id").cast("long")).alias("capture_key")))
    return resolve_revisits(stage_table(found.drop("capture_key", "payload"), "warc")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
