"""Web pages in WARC archives: written in parallel, read back record by record.

An archive is a row of gzip members, one for each record. A record has named
headers, a block of as many bytes as its Content-Length says, and an empty line
at the end. The block is the server's answer: HTTP headers and the page itself,
the payload. A page whose payload is stored already becomes a revisit record, which
names the first one and keeps the HTTP headers alone.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import saved
from tablescope.sources.stores import store_at

#: Payloads of fewer bytes are stored each time.
SHORTEST_REVISIT = 100
#: A task starts a new archive after so many compressed bytes.
ARCHIVE_BYTES = 16 << 20
#: Bytes read, and decompressed, at once.
STEP = 1 << 18

_END = b"\r\n\r\n"
_PAGE = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: of pages with equal html of
    at least ``shortest`` bytes, all but the one with the smallest page_id refer
    to that one. It is null for the others, for pages without a page_id, and for
    repeated rows of the smallest page_id.

    Pages are grouped by digest, which holds a popular page's copies together
    before they are shuffled, and only short rows are joined by it."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.length(html) >= shortest).select("page_id", F.sha2(html, 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    return keyed.join(later, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    """One WARC record, not yet compressed."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{quote(page_id, safe='')}>" if page_id is not None else "<urn:page>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_PAGE}{quote(refers_to, safe='')}>"}
    headers["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in headers.items()], "\r\n"]).encode() + block + _END


def write_warc(pages: DataFrame, path: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html and refers_to,
    as from ``mark_revisits``) to archives in the folder ``path``, which all
    executors must reach, and returns their names: archive, records.

    A null html is an empty page. A task that is repeated writes new archives,
    and only those of completed tasks are named in the result.
    """
    store, folder = store_at(path)
    store.create_dir(folder, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = store_at(path)
        task = TaskContext.get()
        out, names, counts, size = None, [], [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(names):04d}.warc.gz")
                    counts.append(0)
                    out, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                member = zlib.compress(record(*row, date), wbits=31)
                out.write(member)
                counts[-1] += 1
                size += len(member)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{path}/{n}" for n in names], pa.string()), pa.array(counts, pa.int64())], ["archive", "records"])

    rows = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return saved(rows.mapInArrow(run, "archive string, records bigint"), "archives")


class Members:
    """The decompressed bytes of a gzip stream, member by member, in small steps."""

    def __init__(self, stream):
        self.stream, self.packed, self.held = stream, b"", b""
        self.inflate = None

    def next(self) -> bool:
        """Goes to the next member, past what is left of this one; False after the last."""
        while self.inflate is not None and self._more():
            self.held = b""
        self.packed = self.packed or self.stream.read(STEP)
        self.inflate, self.held = zlib.decompressobj(wbits=31), b""
        return bool(self.packed)

    def _more(self) -> bool:
        while not self.inflate.eof:
            self.packed = self.packed or self.stream.read(STEP)
            ended = not self.packed
            found = self.inflate.decompress(self.packed, STEP)
            self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if found:
                self.held += found
                return True
            if ended and not self.inflate.eof:
                raise EOFError("the archive ends inside a record")
        return False

    def until(self, mark: bytes) -> bytes:
        """The bytes up to ``mark``, which is passed over."""
        start = 0
        while (at := self.held.find(mark, start)) < 0:
            start = max(0, len(self.held) - len(mark))
            if not self._more():
                raise ValueError("a record without an end of its headers")
        found, self.held = self.held[:at], self.held[at + len(mark) :]
        return found

    def exactly(self, size: int) -> bytes:
        parts, left = [], size
        while left > len(self.held):
            parts.append(self.held)
            left -= len(self.held)
            self.held = b""
            if not self._more():
                raise ValueError("a record shorter than its Content-Length")
        parts.append(self.held[:left])
        self.held = self.held[left:]
        return b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _name(value: str | None) -> str | None:
    """A page_id from a record's id; other ids stay as they are."""
    if value is None or value == "<urn:page>":
        return None
    value = value.removeprefix("<").removesuffix(">")
    return unquote(value[len(_PAGE) :]) if value.startswith(_PAGE) else value


def _fits(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has a labelled digest, in hexadecimal or base 32; True without one."""
    label, _, value = (digest or "").partition(":")
    if label.lower() not in hashlib.algorithms_guaranteed or not value:
        return True
    found = hashlib.new(label.lower(), data)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def read_records(stream) -> Iterator[dict]:
    """The records of an open archive, one after the other. A record that cannot
    be read, or does not match its digests, says so in ``problem``."""
    members = Members(stream)
    while True:
        try:
            if not members.next():
                return
            headers = _headers(members.until(_END))
            block = members.exactly(int(headers["content-length"]))
            framed = members.exactly(len(_END)) == _END
        except (EOFError, zlib.error):  # nothing after it can be found
            yield {"problem": "compression"}
            return
        except (ValueError, KeyError):
            yield {"problem": "framing"}
            continue
        payload, http = block, {}
        if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
            head, _, payload = block.partition(_END)
            http = _headers(head)
        kind = headers.get("warc-type")
        stored = kind != "revisit"
        right = _fits(headers.get("warc-block-digest"), block) and (not stored or _fits(headers.get("warc-payload-digest"), payload))
        size = http.get("content-length", "")
        yield {
            "record_type": kind,
            "page_id": _name(headers.get("warc-record-id")),
            "refers_to": _name(headers.get("warc-refers-to")),
            "url": headers.get("warc-target-uri"),
            "payload_bytes": len(payload) if stored else int(size) if size.isdigit() else None,
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else headers.get("warc-payload-digest", "").partition(":")[2],
            "payload": payload if stored else None,
            "problem": None if right and framed else "digest" if framed else "framing",
        }


_COLUMNS = {
    "record_type": pa.string(),
    "page_id": pa.string(),
    "refers_to": pa.string(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
    "problem": pa.string(),
}


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all ``archives`` (archive: a path that executors can open).

    One row for each record: archive, record_type, page_id (for archives from
    elsewhere the record's id), refers_to, url, payload_bytes, payload_digest
    (SHA-256), payload (left out without ``payloads``) and problem: null, or
    digest, framing or compression. A revisit has the length and digest of the payload that
    it refers to, and no payload. An archive is read once from start to end,
    whatever its size, with one record in memory.
    """
    fields = {k: t for k, t in _COLUMNS.items() if payloads or k != "payload"}
    schema = pa.schema([("archive", pa.string()), *fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = store_at(archive)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row in read_records(stream):
                        rows.append({"archive": archive, **{k: row.get(k) for k in fields}})
                        held += len(row.get("payload") or b"") if payloads else 0
                        if len(rows) >= 1000 or held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "bigint", pa.binary(): "binary"}
    columns = ", ".join(f"{f.name} {kinds.get(f.type, 'string')}" for f in schema)
    named = archives.select("archive")
    return named.repartition(max(1, named.count())).mapInArrow(run, columns)
