"""Web pages in WARC archives, found again through a two-level index of their addresses.

Each page becomes a record of its own gzip member. A page whose payload another page already has is
a *revisit* that names the first one and holds no payload. The index lists all records sorted by
their address with the host reversed, in compressed blocks; a sparse directory holds the first
address of each block. A lookup searches the directory, reads the blocks that may hold the address,
and then just the byte ranges of the records.

Tasks write files of their own, and only what finished tasks report enters the index.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.storage import stored
from fraudscope.llm.token_files import _filesystem
from fraudscope.session import join_path

INDEX = "key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
#: Index lines in a block, and slices in which pages of equal payload are joined with the first.
BLOCK_LINES, SLICES = 1000, 16
#: A record is read with those near it, and a task reads about so many bytes.
RUN_BYTES, TASK_BYTES = 8 << 20, 64 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def address_key(url: str | None) -> str:
    """The address with its host's parts reversed, so that pages of a site stand together."""
    url = quote(url or "", safe="/:?#[]@!$&'()*+,;=%~")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    rest = parts.path + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){rest or '/'}"


def _record(page: dict) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length."""
    payload, first = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Target-URI: {quote(page['url'] or '', safe='')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        *([] if first is None else [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{first}>"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files with their index to ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the smallest id is the
    response, and the others revisit it; pages that share both id and payload are all responses.
    A null html is an empty payload; a null url stands under the empty address. Other columns are
    not read. An empty table gives an empty index.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "slice": F.pmod(F.xxhash64("page_id"), F.lit(SLICES)).cast("int")})
    copies = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    copies = copies.filter("pages > 1").select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    marked = rows.join(copies, ["digest", "slice"], "left")
    marked = marked.withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("first", "slice")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            lines = []
            for page in (row for k in range(0, batch.num_rows, 500) for row in batch.slice(k, 500).to_pylist()):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(_record(page), 4, mtime=0)
                out.write(member)
                lines.append({"key": address_key(page["url"]), "page_id": page["page_id"], "file": name, "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(lines, _arrow(INDEX))
        if out:
            out.close()

    def write_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        name, out, offset, waiting = f"index-{uuid.uuid4().hex}.gz", None, 0, []

        def block(lines: list[dict]) -> dict:
            nonlocal out, offset
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            text = "".join(f"{x['key']}\t{'' if x['page_id'] is None else x['page_id']}\t{x['file']}\t{x['offset']}\t{x['length']}\n" for x in lines)
            member = gzip.compress(text.encode(), mtime=0)
            out.write(member)
            offset += len(member)
            return {"first_key": lines[0]["key"], "file": name, "offset": offset - len(member), "length": len(member)}

        for batch in batches:
            waiting += batch.to_pylist()
            full = len(waiting) - len(waiting) % BLOCK_LINES
            found = [block(waiting[k : k + BLOCK_LINES]) for k in range(0, full, BLOCK_LINES)]
            waiting = waiting[full:]
            yield pa.RecordBatch.from_pylist(found, _arrow(DIRECTORY))
        yield pa.RecordBatch.from_pylist([block(waiting)] if waiting else [], _arrow(DIRECTORY))
        if out:
            out.close()

    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    captures = join_path(folder, "captures")
    marked.mapInArrow(write, INDEX).write.parquet(captures)  # once, as the archives' names are new in each run
    lines = marked.sparkSession.read.schema(INDEX).parquet(captures)
    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(write_blocks, DIRECTORY).write.parquet(join_path(folder, "directory"))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _read_record(member: bytes) -> dict:
    """The page of one record, with the digest and size that its headers or its payload give."""
    head, _, body = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    page = lambda uri: None if uri == "<urn:page:None>" else int(uri[len("<urn:page:") : -1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page(fields["WARC-Refers-To"]) if revisit else None,
        "payload_bytes": int(http.rsplit(b": ", 1)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def look_up(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """The archived pages at the addresses in ``urls.url``, one row per record.

    Addresses that aren't archived give no row; repeated ones count once; a null one is the empty
    address. A revisit has no ``payload``, but its size and digest. ``payload_digest`` of a response
    is taken from the payload that was read.
    """

    def find_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        directory = pq.read_table(f"{root}/directory", filesystem=store).sort_by([("first_key", "ascending"), ("file", "ascending"), ("offset", "ascending")])
        first = directory["first_key"].to_pylist()
        for batch in batches:
            keys, blocks = [], []
            for key in {address_key(url) for url in batch.column("url").to_pylist()}:
                own = range(max(0, bisect_left(first, key) - 1), bisect_right(first, key))
                blocks += own
                keys += [key] * len(own)
            found = directory.take(pa.array(blocks, pa.int64())).select(["file", "offset", "length"])
            yield from found.append_column("key", pa.array(keys, pa.string())).combine_chunks().to_batches()

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        at, lines = None, {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if at != (row["file"], row["offset"]):
                    at, lines = (row["file"], row["offset"]), {}
                    with store.open_input_file(f"{root}/{row['file']}") as f:
                        text = gzip.decompress(f.read_at(row["length"], row["offset"])).decode()
                    for line in text.split("\n")[:-1]:
                        key, page_id, file, offset, length = line.split("\t")
                        lines.setdefault(key, []).append({"file": file, "offset": int(offset), "length": int(length)})
                found += lines.get(row["key"], [])
            yield pa.RecordBatch.from_pylist(found, _arrow("file string, offset long, length long"))

    def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        name, f = None, None
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                pages = []
                for row in batch.slice(k, 500).to_pylist():
                    if name != row["file"]:
                        name, f = row["file"], store.open_input_file(f"{root}/{row['file']}")
                    pages.append(_read_record(f.read_at(row["length"], row["offset"])))
                yield pa.RecordBatch.from_pylist(pages, _arrow(RECORD))

    blocks = urls.select("url").distinct().mapInArrow(find_blocks, "file string, offset long, length long, key string").distinct()
    places = blocks.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read_blocks, "file string, offset long, length long")
    # Places are short, but the records that they stand for aren't: tasks are counted by the bytes to read.
    places = stored(places, "record-places")
    to_read = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, to_read // TASK_BYTES + 1)
    records = places.repartition(tasks, "file", F.floor(F.col("offset") / RUN_BYTES)).sortWithinPartitions("file", "offset")
    pages = records.mapInArrow(read_records, RECORD)
    return pages.withColumn("url", F.url_decode("url"))
