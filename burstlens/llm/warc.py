"""Write and read web archives (WARC) with one Zstandard frame per record.

The archives are ordinary ``.warc.zst`` streams: a skippable frame with the
compression dictionary, then one frame per record.  Spark's text writer puts
them on any storage; its line separator is an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burstlens.llm.common import stored, text_chunks
from burstlens.session import ship_code

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGICS[0], 0).decode()
DICTIONARY_BYTES = 32 << 10
#: Records at the start of an archive that its dictionary is made from.
SAMPLE_RECORDS = 200
#: Shorter payloads are always stored in full.
SHORTEST_REVISIT = 1000
_NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")


def mark_revisits(records: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """Adds ``refers_to``: for a payload stored with another record, that record's id.

    Of records with equal payloads of at least ``shortest`` bytes, the one
    with the largest ``record_id`` keeps the payload.  Expects ``record_id``,
    ``uri`` and ``payload`` (null: empty); records without an id are kept in full.
    """
    digest = F.sha1(F.coalesce("payload", F.lit("")).cast("binary"))
    long_ones = records.where(F.octet_length("payload") >= shortest).select("record_id", digest.alias("digest"))
    digests = stored(long_ones, "payload-digests")
    kept = digests.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(kept, "digest").where(F.col("record_id") != F.col("refers_to"))
    revisits = stored(revisits.select("record_id", "digest", "refers_to").distinct(), "revisits")
    marked = records.select("record_id", "uri", "payload", digest.alias("digest"))
    return marked.join(revisits, ["record_id", "digest"], "left").select("record_id", "uri", "payload", "refers_to")


def _urn(record_id: object) -> str:
    return f"<urn:record:{quote(str(record_id), safe='')}>"


def _record(record_id: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record: its headers, the HTTP headers and, unless it is a revisit, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(record_id) if record_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if uri is not None:
        headers["WARC-Target-URI"] = "".join(quote(c) if c in "%\r\n" else c for c in uri)
    if refers_to is not None:
        headers["WARC-Refers-To"] = _urn(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too little text to learn from
        return None


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """One archive per partition under ``path``, one record per row of ``records``.

    ``records`` has ``record_id``, ``uri``, ``payload`` and ``refers_to`` (null
    for records stored in full).  An archive whose records are too few to make
    a dictionary has none.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for chunk in text_chunks(batches, "payload"):
            columns = (chunk.column(c).to_pylist() for c in ("record_id", "uri", "payload", "refers_to"))
            found = [_record(i, uri, p or b"", ref, date) for i, uri, p, ref in zip(*columns, strict=True)]
            frames = []
            if packer is None:
                learned = _dictionary([r[: 64 << 10] for r in found[:SAMPLE_RECORDS]])
                packer = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True)
                if learned:
                    data = learned.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
            frames += map(packer.compress, found)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    ship_code()
    payload = F.col("payload").cast("binary").alias("payload")  # kept byte for byte
    frames = records.select("record_id", "uri", payload, "refers_to").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame that begins at ``start`` ends."""
    at = start + zstandard.frame_header_size(data[start : start + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    at += 4 * zstandard.get_frame_parameters(data[start : start + 18]).has_checksum
    if at > len(data):
        raise ValueError("the archive ends inside a frame")
    return at


def frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every record frame, in order.

    Raises ValueError or ZstdError where the archive is damaged.
    """
    data, at, learned = memoryview(archive), 0, None
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE_MAGICS:
            if at + 8 + size > len(data):
                raise ValueError("the archive ends inside a frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(data[8 : 8 + size])
                if content[:4] == struct.pack("<I", FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                learned = zstandard.ZstdCompressionDict(content)
            at += 8 + size
        elif magic == FRAME_MAGIC:
            end = _frame_end(data, at)
            yield at, zstandard.ZstdDecompressor(dict_data=learned).decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError("no frame begins here")


def parse_record(record: bytes) -> dict[str, object]:
    """A record's fields; ValueError if headers, lengths or digests don't hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = [name for name in _NEEDED if not headers.get(name.lower())]
    if missing:
        raise ValueError(f"header missing: {', '.join(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the length is not what Content-Length says")
    kind, payload = headers["warc-type"], rest[:-4]
    size = len(payload)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        fields = (line.partition(b":") for line in http.split(b"\r\n")[1:])
        sizes = [value.strip() for name, _, value in fields if name.strip().lower() == b"content-length"]
        size = int(sizes[0]) if sizes and sizes[0].isdigit() else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError("the payload's length is not what its Content-Length says")
    algorithm, _, encoded = headers.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded).hex() if algorithm == "sha1" and len(encoded) == 32 else None
    if kind != "revisit":
        actual = hashlib.sha1(payload).hexdigest()
        if digest not in (None, actual):
            raise ValueError("the payload's digest differs")
        digest = actual
    names = {key: headers.get(name, "") for key, name in (("id", "warc-record-id"), ("ref", "warc-refers-to"))}
    names = {k: unquote(v.strip("<>").removeprefix("urn:record:")) if v else None for k, v in names.items()}
    uri = headers.get("warc-target-uri")
    return {
        "record_id": names["id"],
        "record_type": kind,
        "uri": None if uri is None else unquote(uri) if "%" in uri else uri,
        "refers_to": names["ref"],
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


_FIELDS = (
    "archive string, offset long, record_id string, record_type string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, one row each.

    Every record's headers, lengths and payload digest are checked; a record
    that fails has only ``archive``, ``offset`` and ``error``.  An archive that
    is damaged between records gives one such row, after the records before
    it.  Revisits have the size and digest of the payload they refer to.
    Without ``payloads``, that column is null.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FIELDS))

    def records(archive: str, content: bytes) -> Iterator[dict[str, object]]:
        at = 0
        try:
            for at, record in frames(content):
                try:
                    fields = parse_record(record)
                except ValueError as reason:
                    fields = {"error": str(reason)}
                if not payloads:
                    fields.pop("payload", None)
                yield {"archive": archive, "offset": at, **fields}
        except (ValueError, zstandard.ZstdError) as reason:
            yield {"archive": archive, "offset": at, "error": str(reason)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for row in records(archive.as_py(), content.as_py()):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ship_code()
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _FIELDS)
