"""Write pages as WARC archives, and read archives of any size in parallel by byte ranges.

Tasks access files through PyArrow, which does not use the session's Hadoop configuration. A shared disk needs no setup.
Any other file system must be supported by PyArrow, with its configuration and credentials available on the executors.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.errors import InvalidArgumentError
from candlemill.llm.batches import SLICE_BYTES, split_batches
from candlemill.llm.frames import prepare_lookup_table
from candlemill.llm.warc_format import WarcReader, WarcRecord, encode_record

RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, url string,"
    " headers map<string,string>, http_headers string, payload binary, confirmed boolean"
)
# The WARC profile URI for a revisit record whose payload is identical to the original's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 6,
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return the count.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the smallest id become response records, and the rest become
    revisit records that reference the original and have no payload. The id is stored in the ``WARC-Page-ID`` header.
    The header for a null id or URL is omitted, and extra columns are ignored. Each task writes one file, which is
    renamed to its final path only once complete.
    """
    folder, exists = _resolve_folder(pages.sparkSession, folder)
    if exists:
        raise InvalidArgumentError(f"{folder} already exists")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records_df = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    records_df = records_df.withColumn("digest", F.sha2("payload", 256))
    by_digest = records_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("pages")
    ).where("pages > 1")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (
            page
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        members = (_encode_page_record(page, date, level) for page in partition_pages)
        yield pa.record_batch({"records": [_write_file(folder, members)]})

    fs, path = _get_file_system(folder)
    fs.create_dir(path)
    counts_df = records_df.join(
        prepare_lookup_table(originals_df.drop("pages")), "digest", "left"
    ).mapInArrow(write_partition, "records long")
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic number, validates each
    candidate by decoding it, and reads the records that start in the split, even if they end beyond it. No index is
    needed.

    ``headers`` holds the WARC headers, keyed by lowercase name. A corrupt or truncated byte range produces a row of
    type 'damaged', and all valid records around it are still returned. ``confirmed`` is false for a record between
    two nearby corrupt ranges, since it might be part of a corrupt record's payload.
    """
    if split_bytes < 1:
        raise InvalidArgumentError("a range needs at least one byte")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                for rows in _read_range(
                    split["path"], split["start"], split["start"] + split_bytes
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    num_partitions = max(
        (total_bytes or 0) // max(split_bytes, 1 << 20) + 1,
        min(file_count, spark.sparkContext.defaultParallelism),
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

    digest, payload = page["digest"], page["payload"]
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": build_record_id(page["original_id"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload), level
    )


def _write_file(folder: str, members: Iterator[bytes]) -> int:
    """Write this task's file and return the record count. A retry writes the same records to the same path."""
    if (first := next(members, None)) is None:
        return 0
    task_context, count = TaskContext.get(), 0
    fs, path = _get_file_system(folder)
    temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for member in chain([first], members):
            stream.write(member)
            count += 1
    fs.move(temp_path, f"{path}/part-{task_context.partitionId():06d}.warc.gz")
    return count


def _read_range(uri: str, start: int, stop: int) -> Iterator[list[dict]]:
    fs, path = _get_file_system(uri)
    rows, batch_bytes = [], 0
    with fs.open_input_file(path) as file:
        for record in WarcReader(file).records(start, stop):
            rows.append(_record_to_row(uri, record))
            batch_bytes += len(record.block) + record.end - record.offset
            if batch_bytes >= SLICE_BYTES:
                yield rows
                rows, batch_bytes = [], 0
    yield rows


def _record_to_row(uri: str, record: WarcRecord) -> dict:
    http_headers, payload = record.split_http()
    return {
        "path": uri,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": record.headers.get("warc-type", "damaged"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "headers": list(record.headers.items()),
        "http_headers": http_headers,
        "payload": payload,
        "confirmed": record.confirmed,
    }


def _resolve_folder(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Return the folder's fully qualified path under the session's Hadoop configuration, and whether it exists."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(folder))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString(), fs.exists(path)


def _get_file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
