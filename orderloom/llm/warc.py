"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

Both reference the source response in ``WARC-Refers-To`` and preserve its URI, date and digests. The metadata record
stores all the response's WARC and HTTP headers as JSON, along with the page's head and links. Record ids are derived
deterministically from the source record's id, so a retried task writes identical bytes. No shuffle is required.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.html_text import ParsedPage, parse_html
from orderloom.llm.tasks import configure_arrow_batch_size
from orderloom.llm.warc_records import (
    RECORD_END,
    MalformedRecord,
    Message,
    is_digest_mismatch,
    compute_digest,
    parse_message,
    parse_record,
    extract_payload,
    serialize_record,
    split_records,
    decode_payload,
)

BATCH_BYTES = 2**22
GZIP_MAGIC = b"\x1f\x8b"
HTML_TYPES = ("text/html", "application/xhtml+xml")
BLOCK_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}

DERIVED_SCHEMA = """
    warc_type string, record_id string, refers_to string, target_uri string, warc_date string, block_digest string,
    source_block_digest string, source_payload_digest string, fault string, record binary
"""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``archive``, ``record_no`` and ``record`` bytes.

    Each file is read by a single task and can be up to 2 GB. Corrupt regions are returned as unparseable records,
    as is the remainder of a file whose gzip stream is truncated or corrupt.
    """
    schema = StructType.fromDDL("archive string, record_no bigint, record binary")
    arrow_schema = to_arrow_schema(schema)

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, record in enumerate(
                    _iter_archive_records(content.as_py())
                ):
                    yield {"archive": archive, "record_no": record_no, "record": record}

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        lambda batches: _batch_rows(split_archives(batches), arrow_schema), schema
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive metadata and conversion records from the WARC responses in ``record``. Other columns are ignored.

    Every response, including duplicates, produces a row with ``warc_type`` "metadata". A successful HTML or plain-text
    response, even an empty one, also produces a "conversion" row. ``record`` holds the new record's bytes, and the
    other columns expose its main headers. Other record types are skipped.

    ``fault`` identifies any error in the source record. A digest mismatch or undecodable body means no conversion
    is produced. A null or unparseable record produces a single row with only ``fault`` set.
    """
    schema = StructType.fromDDL(DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def derive_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (
            record.as_py() or b"" for batch in batches for record in batch["record"]
        )
        return _batch_rows(
            (row for source in sources for row in _derive_from_record(source)),
            arrow_schema,
        )

    configure_arrow_batch_size(records.sparkSession)
    return records.select("record").mapInArrow(derive_partition, schema)


def write_archives(derived_records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files partitioned by ``warc_type``. ``path`` must not already exist."""
    # The text writer passes bytes through unchanged, and restores each record's terminator as the line separator.
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    lines = derived_records.where("record IS NOT NULL").select(
        "warc_type", unterminated
    )
    lines.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _iter_archive_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    try:
        yield from split_records(
            gzip.open(stream) if content.startswith(GZIP_MAGIC) else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _derive_from_record(data: bytes) -> list[dict]:
    try:
        source = parse_record(data)
    except MalformedRecord as error:
        return [{"fault": str(error), "record": None}]
    if source["WARC-Type"] != "response":
        return []

    # For non-HTTP responses, treat the entire body as the payload.
    response = (
        parse_message(source.body)
        if source.body.startswith(b"HTTP/")
        else Message("", [], source.body)
    )
    payload = extract_payload(response)
    try:
        page, fault = _extract_page(source, response, payload), None
    except MalformedRecord as error:
        page, fault = None, str(error)

    lineage = {
        "refers_to": source["WARC-Record-ID"],
        "target_uri": source["WARC-Target-URI"],
        "warc_date": source["WARC-Date"],
        "source_block_digest": source["WARC-Block-Digest"]
        or compute_digest(source.body),
        "source_payload_digest": source["WARC-Payload-Digest"]
        or compute_digest(payload),
        "fault": fault,
    }
    http_metadata = {
        "Status-Line": response.first_line,
        "Headers": response.header_values(),
        "Entity-Length": len(payload),
        "Entity-Digest": lineage["source_payload_digest"],
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.header_values(),
        "Payload-Metadata": {
            "Block-Digest": lineage["source_block_digest"],
            "HTTP-Response-Metadata": http_metadata,
        },
    }
    metadata = _build_derived_record(
        "metadata", json.dumps({"Envelope": envelope}), lineage
    )
    return (
        [
            metadata,
            _build_derived_record(
                "conversion", page.text, lineage, metadata["record_id"]
            ),
        ]
        if page
        else [metadata]
    )


def _extract_page(
    source: Message, response: Message, payload: bytes
) -> ParsedPage | None:
    """Validate the digests and parse a 2xx HTML or plain-text response. Return None for other responses."""
    if is_digest_mismatch(source["WARC-Block-Digest"], source.body):
        raise MalformedRecord("block_digest_mismatch")
    # Crawlers differ in whether they compute the digest before or after de-chunking, so accept either.
    if all(
        is_digest_mismatch(source["WARC-Payload-Digest"], content)
        for content in (payload, response.body)
    ):
        raise MalformedRecord("payload_digest_mismatch")
    media_type = (response["Content-Type"] or "").partition(";")[0].strip().lower()
    if not response.first_line.partition(" ")[2].startswith("2") or media_type not in (
        *HTML_TYPES,
        "text/plain",
    ):
        return None
    text = decode_payload(response, payload)
    return parse_html(text) if media_type in HTML_TYPES else ParsedPage(text=text)


def _build_derived_record(
    warc_type: str, content: str, lineage: dict, metadata_record_id: str | None = None
) -> dict:
    block = content.encode(errors="replace")
    uuid_name = f"{warc_type} {lineage['refers_to']} {lineage['source_block_digest']}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = compute_digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": lineage["warc_date"],
        "WARC-Target-URI": lineage["target_uri"],
        "WARC-Refers-To": lineage["refers_to"],
        "WARC-Refers-To-Block-Digest": lineage["source_block_digest"],
        "WARC-Refers-To-Payload-Digest": lineage["source_payload_digest"],
        "WARC-Metadata-Record-ID": metadata_record_id,
        "WARC-Block-Digest": block_digest,
        "Content-Type": BLOCK_TYPES[warc_type],
    }
    record_fields = {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return {**record_fields, **lineage, "record": serialize_record(headers, block)}


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing once their records total at least ``BATCH_BYTES``."""
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += len(row["record"] or RECORD_END)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, buffered_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
