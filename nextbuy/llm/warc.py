"""Write web pages as WARC archives and read archives in parallel by byte range.

Each record is a separate gzip member. A read task scans its range for the gzip magic bytes,
validates each candidate by decoding it, and reads the records that start inside the range. This
makes files splittable without an index, so the ranges of one large file can be read in parallel.

Tasks open files through Arrow, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    length,
    lit,
    lpad,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextbuy.llm.batches import SLICE_BYTES
from nextbuy.llm.warc_format import (
    CorruptArchiveError,
    encode_member,
    read_records_in_range,
)
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.session import task_count
from nextbuy.sources.files import Location
from nextbuy.sources.scratch import materialize
from nextbuy.tasks import settle_worker, ship_package

RANGE_BYTES = 32 * 2**20
PAGE_ID_HEADER = "WARC-Page-ID"
RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, "
    "url string, headers map<string, string>, payload binary"
)

_WARC_SUFFIX = ".warc.gz"
_BUFFER_BYTES = 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Base32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_chunks = (substring(sha1(payload), start, 10) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response, and the rest as payload-free revisits that reference it.

    Null html becomes an empty payload, and the header for a null id or URL is omitted. Null ids
    rank lowest, with the URL as tiebreaker. Exact duplicate rows produce duplicate records. Other
    columns are ignored, and empty input produces a directory with no archives. ``_SUCCESS`` is
    written last. Archives only become visible once complete, and a retried task overwrites its
    earlier output.
    """
    target = Location(pages.sparkSession, output_dir)
    if any(target.names()):
        raise FileExistsError(f"{output_dir} is not empty")
    ship_package(pages.sparkSession)
    records = _build_records(pages, min_revisit_bytes, fetched_at or datetime.now(UTC))
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        if (first_batch := next(batches, None)) is not None:
            _write_archive(uri, chain([first_batch], batches), compression_level)
        yield from ()

    records.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    (target / "_SUCCESS").write_bytes(b"")


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``, with schema ``RECORD_SCHEMA``.

    Keys in ``headers`` are lowercase. Revisit records have an empty payload; see
    ``resolve_revisits``. Empty files and directories yield no rows. Corrupt data fails the read.
    """
    if range_bytes < 1:
        raise ValueError("range_bytes must be positive")
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(
                split["path"], split["length"], split["start"], range_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + sum(
                    map(len, row["headers"].values())
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # With the content column pruned, the binaryFile source lists files without reading them.
    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{_WARC_SUFFIX}")
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    return (
        files.where(col("length") > 0)
        .select("path", "length", explode(start_offsets).alias("start"))
        .repartition(task_count(spark), "path", "start")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response that each revisit references.

    It is null for other record types and when the referenced response is missing from ``records``.
    """
    records = materialize(records.drop("original"))
    responses = (
        records.where(col("record_type") == "response")
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .dropDuplicates(["refers_to"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = salted_lookup_join(
        records.where(is_revisit), materialize(responses), ["refers_to"], "left"
    )
    return revisits.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _build_records(
    pages: DataFrame, min_revisit_bytes: int, fetched_at: datetime
) -> DataFrame:
    """Build each page's WARC ``headers``, original payload ``size`` and ``payload`` to store."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        struct("page_id", "url").cast("struct<id: long, url: string>").alias("page"),
        payload.alias("payload"),
        length(payload).alias("size"),
        # Deduplicate on SHA-256 because SHA-1 is not collision-resistant.
        unhex(sha2(payload, 256)).alias("content"),
    )
    digests = materialize(
        pages.where(col("size") >= min_revisit_bytes).select("content", "page")
    )
    duplicates = materialize(
        digests.groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    pages = salted_lookup_join(
        pages,
        duplicates,
        ["content"],
        "left",
        hot=detect_hot_keys(digests, ["content"]),
    )

    is_revisit = coalesce(col("page") != col("original"), lit(False))
    warc_date = lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("page.url"),
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    return pages.select(
        struct(*(value.alias(name) for name, value in headers.items())).alias(
            "headers"
        ),
        "size",
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _record_id(page_col: str) -> Column:
    """Derive a version 8 UUID from a page and its content, so ids are consistent across tasks."""
    hex_digest = sha2(concat(to_json(page_col), F.hex("content")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _write_archive(
    output_uri: str, batches: Iterator[pa.RecordBatch], level: int
) -> None:
    file_system, output_dir = _open_file_system(output_uri)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
        for batch in batches:
            for headers, size, payload in zip(*batch.columns, strict=True):
                block = _HTTP_HEADER_TEMPLATE % size.as_py() + payload.as_py()
                archive.write(encode_member(headers.as_py(), block, level))
    file_system.move(
        temp_path,
        f"{output_dir}/part-{TaskContext.get().partitionId():05d}{_WARC_SUFFIX}",
    )


def _read_range(
    file_uri: str, file_size: int, start: int, range_bytes: int
) -> Iterator[dict]:
    file_system, path = _open_file_system(quote(file_uri, safe="/:@"))
    with io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as file:
        try:
            for record in read_records_in_range(
                file, file_size, start, min(file_size, start + range_bytes)
            ):
                yield {
                    "file": file_uri,
                    "offset": record.start,
                    "record_type": record.headers.get("warc-type"),
                    "record_id": record.headers.get("warc-record-id"),
                    "refers_to": record.headers.get("warc-refers-to"),
                    "url": record.headers.get("warc-target-uri"),
                    "headers": record.headers,
                    "payload": record.payload,
                }
        except CorruptArchiveError as error:
            error.add_note(f"while reading {file_uri}")
            raise


def _open_file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
