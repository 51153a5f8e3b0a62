"""Write fetched pages to WARC archives and read archives into Spark DataFrames."""

import functools
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ladlework.llm.warc import records
from ladlework.llm.workers import prepare_workers, sanitize_utf8
from ladlework.operators.joins import skew_safe_join
from ladlework.sources.files import Folder
from ladlework.sources.scratch import materialize

UNREADABLE = "unreadable"

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "first_line": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\s\x00-\x1f\x7f<>]")
_HOST_AND_TARGET = re.compile(r"://([^/?#]*)/?([^#]*)")
_BATCH_BYTES = 2**22
_ROW_OVERHEAD_BYTES = 512


def write_archives(
    fetches: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 100,
    fetches_per_file: int = 5000,
) -> None:
    """Write a request, a response and a metadata record for each row to a new folder.

    Rows have an orderable `id`, `url`, `fetched_at` (UTC timestamp), `content_type`, `payload`
    (binary) and `metadata` (string map). Payloads of at least `min_revisit_bytes` are deduplicated:
    the copy with the smallest id is stored, and the rest become revisit records referring to it.

    A null payload defaults to empty, a null URL to `about:blank` and a null timestamp to the Unix
    epoch. Null ids sort last. Record ids are derived from the row, so duplicate rows produce
    duplicate records. Other columns are ignored. Empty input produces an empty archive. Spark
    commits the files, so a failed task leaves no partial output.
    """
    spark = fetches.sparkSession
    prepare_workers(spark)
    keyed = _with_digest_and_key(fetches)
    first_fetch = F.min(
        F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "url", "date")
    )
    originals = materialize(
        keyed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            first_fetch.dropFields("no_id", "id").alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    joined = skew_safe_join(keyed.drop("id"), originals, ["digest"], "left")
    gzip_members = joined.mapInArrow(_compress_fetches, "members binary")
    # The text writer passes bytes through unchanged but appends a separator to each row. A fetch's
    # last gzip member ends in a zero byte, so strip that byte and let the writer add it back.
    without_last_byte = F.substring("members", F.lit(1), F.length("members") - 1).cast(
        "string"
    )
    writer = gzip_members.select(without_last_byte).write.option(
        "maxRecordsPerFile", fetches_per_file
    )
    writer.text(output_path, compression="none", lineSep="\0")
    output_folder = Folder(spark, output_path)
    for name in output_folder.names_in("."):
        if name.endswith(".txt"):
            output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path`, returning one row per record.

    Each row has the main WARC header fields, the `first_line` and header `fields` of an HTTP block
    or the `fields` of a metadata block, and the size and SHA-256 of the payload as read. If
    `payloads` is false, `payload` is null. Reading a file stops at the first corrupt record and
    emits an `unreadable` row with the error in `first_line`; earlier records are kept.

    A task loads one compressed file at a time, so files must fit in task memory and be under 2 GB.
    """
    prepare_workers(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(path).select("path", "content")
    return files.mapInArrow(
        functools.partial(_read_files, payloads),
        from_arrow_schema(_RECORD_ARROW_SCHEMA),
    )


def _with_digest_and_key(fetches: DataFrame) -> DataFrame:
    """Apply defaults for nulls, then add the payload `digest` and a `key` to derive record ids."""
    fetched_at = F.coalesce(
        F.col("fetched_at").cast("timestamp_ntz"), F.expr("timestamp_ntz'1970'")
    )
    normalized = fetches.select(
        "id",
        F.coalesce(
            F.nullif(sanitize_utf8("url"), F.lit("")), F.lit(_PLACEHOLDER_URL)
        ).alias("url"),
        F.concat(F.translate(fetched_at.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        sanitize_utf8("content_type").alias("content_type"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
        F.col("metadata").cast("map<string, string>"),
    ).withColumn("digest", F.sha2("payload", 256))
    key_json = F.to_json(
        F.struct("id", "url", "date", "content_type", "digest", "metadata")
    )
    return normalized.withColumn("key", F.md5(key_json))


def _compress_fetches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gzip_members = [_serialize_fetch(**row) for row in batch.to_pylist()]
        if any(member[-1] for member in gzip_members):
            raise ValueError("the metadata of a fetch must take less than 16 MB")
        yield pa.record_batch({"members": pa.array(gzip_members, pa.binary())})


def _serialize_fetch(
    key, url, date, content_type, payload, metadata, digest, original
) -> bytes:
    url = _escape_url(url)
    response_id = _record_id(key, "response")

    def build_record(
        record_type: str,
        record_id: str,
        block_type: str,
        extra_fields: list,
        block: bytes,
    ) -> bytes:
        header = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
        ]
        header += [
            ("WARC-Target-URI", url),
            *extra_fields,
            ("Content-Type", block_type),
        ]
        return records.compress_record(header, block)

    def build_concurrent_record(
        record_type: str, block_type: str, block: bytes
    ) -> bytes:
        link_fields = [("WARC-Concurrent-To", response_id)]
        return build_record(
            record_type, _record_id(key, record_type), block_type, link_fields, block
        )

    record_type, response_fields = "response", [
        ("WARC-Payload-Digest", f"sha256:{digest}")
    ]
    http_headers = [("Content-Type", content_type), ("Content-Length", len(payload))]
    if original and original["key"] != key:
        record_type, payload = "revisit", b""
        response_fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", _record_id(original["key"], "response")),
            ("WARC-Refers-To-Target-URI", _escape_url(original["url"])),
            ("WARC-Refers-To-Date", original["date"]),
        ]
    url_match = _HOST_AND_TARGET.search(url)
    host, target = url_match.groups() if url_match else ("", "")
    request = records.serialize_message(f"GET /{target} HTTP/1.1", [("Host", host)])
    response = records.serialize_message("HTTP/1.1 200 OK", http_headers, payload)
    return (
        build_concurrent_record("request", "application/http; msgtype=request", request)
        + build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            response_fields,
            response,
        )
        + build_concurrent_record(
            "metadata",
            "application/warc-fields",
            records.serialize_fields(metadata or []),
        )
    )


def _record_id(key: str, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{record_type}').urn}>"


def _escape_url(url: str) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _read_files(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for row in _read_file(content.as_py(), payloads):
                rows.append(row | {"archive": path})
                buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _read_file(content: bytes, payloads: bool) -> Iterator[dict]:
    try:
        for header, block in records.iter_records(content):
            yield _record_to_row(header, block, payloads)
    except records.CorruptArchiveError as error:
        yield {"record_type": UNREADABLE, "first_line": str(error)}


def _record_to_row(header: records.Fields, block: bytes, payloads: bool) -> dict:
    header = [(name.lower(), value.strip("<>")) for name, value in header]
    header_map = dict(header)
    first_line, fields, payload = None, [], block
    block_type = header_map.get("content-type", "").lower()
    if block_type.startswith("application/http"):
        first_line, fields, payload = records.parse_http(block)
    elif block_type.startswith("application/warc-fields"):
        fields = records.parse_fields(block)
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": header_map.get("warc-type", "").lower(),
        "date": header_map.get("warc-date"),
        "target_uri": header_map.get("warc-target-uri"),
        "concurrent_to": [
            value for name, value in header if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        **({"payload": payload} if payloads else {}),
    }
