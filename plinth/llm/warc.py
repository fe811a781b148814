"""Read and write zstandard-compressed web archives (WARC) with payload deduplication."""

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plinth import storage
from plinth.functions.batch import Batches
from plinth.llm import dictionaries, warc_records
from plinth.llm.documents import as_documents, replicate_rows
from plinth.llm.steps import ScratchSpace, save
from plinth.llm.warc_records import InvalidArchive, Record, parse_int64
from plinth.session import prepare_session, task_count

SUFFIX = ".warc.zst"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES, _BYTES_PER_ROW = 8 << 20, 2048
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 << 20,
    level: int = 3,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row, and return each ``file`` with its ``n_records`` and ``n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the
    response record and its duplicates become revisit records. Smaller payloads are always responses. The
    writer rolls over to a new file after ``file_bytes``. Files are published to ``output`` only when all
    are complete.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL is written as
    ``about:blank``, and invalid URL characters are percent-encoded. A null id is omitted from the headers
    and sorts lowest. Ties on id go to the largest URL, and exactly one of a set of identical rows becomes
    the response. Other columns are ignored, and an empty table produces an empty directory.
    """
    keyed_pages = as_documents(pages, id_col, html_col, url=url_col).selectExpr(
        "struct(doc_id AS page_id, string(url) AS url, unhex(sha1(text)) AS sha1) AS key",
        "text",
    )
    response_exprs = ["key", "octet_length(text) AS size", "binary(text) AS payload"]
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = dictionaries.sample_training_texts(keyed_pages).selectExpr(*response_exprs)
    dictionary = dictionaries.train_dictionary(
        sample.mapInArrow(partial(_sample_records, stamp), "record binary")
    )

    with storage.staged(output, replace_depth=0) as folder, ScratchSpace() as scratch:

        def write_records(name: str, df: DataFrame) -> DataFrame:
            write_partition = partial(
                _write_files, folder, name, dictionary, level, file_bytes, stamp
            )
            return df.mapInArrow(
                write_partition, "file string, n_records bigint, n_bytes bigint"
            )

        should_dedup = F.octet_length("text") >= min_revisit_bytes
        serial_expr = "monotonically_increasing_id() AS serial"
        metadata = scratch.save(
            keyed_pages.where(should_dedup).selectExpr(
                "key", "key.sha1", response_exprs[1], serial_expr
            )
        ).rows
        digest_groups = metadata.groupBy("sha1").agg(
            F.max(F.struct("key", "serial")).alias("top"), F.count("*").alias("n")
        )
        with_canonical = metadata.join(
            scratch.save(digest_groups.where("n > 1")).for_join(), "sha1", "left"
        )
        copy_counts = with_canonical.selectExpr(
            "key", "int(top IS NULL OR serial = top.serial) AS copies"
        )
        responses = replicate_rows(
            keyed_pages.where(should_dedup), copy_counts
        ).selectExpr(*response_exprs)
        revisits = with_canonical.where("serial != top.serial").selectExpr(
            "key", "size", "serial", "top.key AS response"
        )
        files = write_records("responses", responses).union(
            write_records("revisits", revisits.sortWithinPartitions("serial"))
        )
        if min_revisit_bytes > 0:
            files = files.union(
                write_records(
                    "small",
                    keyed_pages.where(~should_dedup).selectExpr(
                        *response_exprs, serial_expr
                    ),
                )
            )
        return save(files).rows


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = 512 << 20,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``folder``, returning one row per record.

    Files larger than twice ``part_bytes`` are split at frame boundaries and decoded in parallel.
    Each record's required headers, length and digests are validated. An invalid record fails the job,
    or becomes a row with only ``file``, ``offset`` and ``error`` if ``strict`` is false. Revisit records
    have empty payloads; see ``resolve_revisits``. If ``payloads`` is false, payloads are still validated
    and measured but not returned.
    """
    reader = (
        prepare_session(spark)
        .read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    )
    files = reader.load(storage.normalized(folder)).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    is_large = F.col("end") > 2 * part_bytes
    n_tasks = task_count(spark)
    split_files = partial(_split_files, part_bytes, max_record_bytes)
    splits = files.where(~is_large).union(
        files.where(is_large).repartition(n_tasks).mapInArrow(split_files, files.schema)
    )
    read_partition = partial(_read_parts, payloads, strict, max_record_bytes)
    return splits.repartition(n_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and join each revisit to its response's ``payload_bytes`` and page id (``refers_to``).

    Both columns are null for a revisit with no matching response in ``records``.
    """
    records = save(records.drop("payload")).rows
    referenced_ids = (
        records.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    responses = records.where("record_type = 'response'").join(
        referenced_ids, "record_id", "left_semi"
    )
    responses = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = (
        records.where(is_revisit)
        .drop("payload_bytes")
        .join(save(responses).for_join(), "refers_to_record", "left")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record_id(key: dict, stamp: str, serial: int | None = None) -> str:
    """Build a deterministic record id.

    Deduplicated responses omit ``serial`` so that their revisits can derive the same id.
    """
    identity = repr((key["page_id"], key["url"], key["sha1"], stamp, serial)).encode()
    return f"<{uuid.UUID(bytes=hashlib.sha1(identity).digest()[:16], version=5).urn}>"


def _target_uri(key: dict) -> str:
    return quote(key["url"] or "about:blank", _URL_SAFE_CHARS)


def _serialize_records(stamp: str, batches: Batches) -> Iterator[bytes]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        key = row["key"]
        response_key = row.get("response")
        headers = {
            "WARC-Type": "revisit" if response_key else "response",
            "WARC-Record-ID": _record_id(key, stamp, row.get("serial")),
            "WARC-Date": stamp,
            "WARC-Target-URI": _target_uri(key),
            "WARC-Page-ID": key["page_id"],
            "WARC-Payload-Digest": warc_records.format_sha1_digest(key["sha1"]),
            "Content-Type": "application/http; msgtype=response",
        }
        if response_key:
            headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            headers["WARC-Refers-To"] = _record_id(response_key, stamp)
            headers["WARC-Refers-To-Target-URI"] = _target_uri(response_key)
            headers["WARC-Refers-To-Date"] = stamp
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
        yield warc_records.serialize_record(
            headers, http_header.encode() + row.get("payload", b"")
        )


def _sample_records(stamp: str, batches: Batches) -> Batches:
    yield pa.record_batch(
        {"record": pa.array(_serialize_records(stamp, batches), pa.binary())}
    )


def _write_files(
    folder: str,
    name: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
    stamp: str,
    batches: Batches,
) -> Batches:
    frames = map(
        dictionaries.make_compressor(dictionary, level).compress,
        _serialize_records(stamp, batches),
    )
    for file_number, first_frame in zip(count(), frames):
        file_name = (
            f"{name}-{TaskContext.get().partitionId():06d}-{file_number:05d}{SUFFIX}"
        )
        with storage.open_output(f"{folder}/{file_name}") as stream:
            n_records, n_bytes = 0, stream.write(
                warc_records.build_dictionary_frame(dictionary)
            )
            for frame in chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(frame)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _open_buffered(path: str) -> io.BufferedReader:
    return io.BufferedReader(storage.open_input(path), 1 << 20)


def _split_files(part_bytes: int, max_record_bytes: int, batches: Batches) -> Batches:
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        with _open_buffered(file_info["path"]) as file:
            starts = warc_records.find_split_offsets(file, part_bytes, max_record_bytes)
        ends = [*starts[1:], file_info["end"]]
        yield pa.record_batch(
            {"path": [file_info["path"]] * len(starts), "start": starts, "end": ends}
        )


def _read_parts(
    payloads: bool, strict: bool, max_record_bytes: int, batches: Batches
) -> Batches:
    buffered_rows, n_bytes = [], 0
    for row in _iter_record_rows(
        (split for batch in batches for split in batch.to_pylist()), max_record_bytes
    ):
        if strict and "error" in row:
            raise InvalidArchive("{file} at byte {offset}: {error}".format_map(row))
        buffered_rows.append(row if payloads else row | {"payload": None})
        n_bytes += _BYTES_PER_ROW + row.get("payload_bytes", 0)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
            buffered_rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)


def _iter_record_rows(splits: Iterable[dict], max_record_bytes: int) -> Iterator[dict]:
    for split in splits:
        with _open_buffered(split["path"]) as file:
            for offset, record in warc_records.read_records(
                file, max_record_bytes, split["start"], split["end"]
            ):
                fields = (
                    _fields(record)
                    if isinstance(record, Record)
                    else {"error": str(record)}
                )
                yield {"file": split["path"], "offset": offset, **fields}


def _fields(record: Record) -> dict:
    headers = record.headers
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": parse_int64(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "content_type": record.http_headers.get(
            "content-type", headers.get("content-type")
        ),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": len(record.payload),
        "payload": record.payload,
    }
