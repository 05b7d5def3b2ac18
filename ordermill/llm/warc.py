"""Write and read web archives (WARC 1.1), including revisit and segmented records.

A large record is stored as a first segment plus continuation records, which may span multiple
files. The reader groups segments by origin ID, sorts them by number, validates the total length
and then decodes the chunked transfer encoding. Unsegmented records are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    sanitise_text,
    ship_package,
)
from ordermill.llm.warc_framing import compress, http_payload, split_records
from ordermill.operators.joins import skew_join
from ordermill.scratch import materialize_table

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Transfer-Encoding: chunked\r\n\r\n"
)
_CHUNK_BYTES = 8 << 10
_IS_SEGMENT = re.compile(r"(?i)\nwarc-segment-number:")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 32 << 10,
    file_bytes: int = 256 << 20,
) -> None:
    """Write `(page_id, url, html)` rows to a new `output_dir`, one gzip member per WARC record.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes
    the response record and the rest become revisit records. Blocks larger than `segment_bytes` are
    segmented, and each file holds at most `file_bytes` of blocks. Spark's text writer commits the
    files, so task retries leave no partial output. The files are named `part-*.txt` even though
    they are in `.warc.gz` format.

    Null html is written as an empty payload and a null url as `about:blank`. Null IDs sort last.
    Duplicate rows are all written, empty input produces no records, and extra columns are ignored.
    """
    ship_package(pages.sparkSession)
    captures = pages.select(
        "page_id",
        F.coalesce(F.translate("url", "\r\n", "  "), F.lit("about:blank")).alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    captures = captures.withColumn("record_id", _record_id("page_id", "url", "digest"))
    captures = _mark_revisits(captures, min_revisit_bytes)
    body = F.when(F.col("original").isNull(), _encode_chunked(F.col("payload")))
    blocks = captures.withColumn(
        "block", F.concat_ws("", F.lit(_HTTP_HEADER), body).cast("binary")
    )
    segments = blocks.withColumn("total", F.length("block")).select(
        *("page_id", "url", "digest", "record_id", "original", "total"),
        F.posexplode(_split_by_size(F.col("block"), segment_bytes)).alias(
            "place", "part"
        ),
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = segments.select(
        _map_binary(compress, _format_record(warc_date, segment_bytes)).alias("member")
    )
    # The text writer always appends a line separator, so use it as the member's trailing zero byte.
    lines = members.selectExpr(
        "string(substring(member, 1, length(member) - 1)) AS value"
    )
    records_per_file = max(1, file_bytes // segment_bytes)
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, lineSep="\0"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at `path` into one row per record, reassembling segments.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `segments`,
    `payload` and `problem`. `payload` is the HTTP body for a response or request, null for a
    revisit, and the content block for any other record. If it cannot be recovered, it is null and
    `problem` gives the reason; the unreadable remainder of a corrupt file yields one such row.
    Each task holds one file in memory at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def parse_records(segmented: bool) -> DataFrame:
        return map_batches(
            files,
            partial(_parse_record_batches, segmented),
            "header string, block binary",
        )

    unsegmented = parse_records(False).selectExpr(
        "*", "1 AS segments", "if(block IS NULL, 'damaged file', NULL) AS problem"
    )
    record_type = _header_field("WARC-Type")
    is_http = F.lower(_header_field("Content-Type")).startswith("application/http")
    records = unsegmented.unionByName(_reassemble_segments(parse_records(True))).select(
        _header_field("WARC-Record-ID").alias("record_id"),
        record_type.alias("record_type"),
        _header_field("Page-ID").try_cast("long").alias("page_id"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Refers-To").alias("refers_to_record"),
        "segments",
        "problem",
        F.when(is_http, _map_binary(http_payload, F.col("block")))
        .otherwise(F.col("block"))
        .alias("payload"),
    )
    expects_payload = ~F.col("record_type").eqNullSafe("revisit")
    is_malformed = expects_payload & F.col("payload").isNull()
    return records.withColumns(
        {
            "problem": F.coalesce(
                "problem", F.when(is_malformed, "broken HTTP framing")
            ),
            "payload": F.when(expects_payload, F.col("payload")),
        }
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return each page's payload size and SHA-256, resolving revisits to their original response.

    For a revisit, `refers_to` is the original page ID. If the original response is missing, the
    size and digest are null.
    """
    pages = materialize_table(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("holder"),
            "problem",
        )
    ).withColumn("key", F.xxhash64("holder"))
    responses = pages.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "key", "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = skew_join(
        revisits, response_lookup.distinct(), ["key", "holder"]
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _mark_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`: the ID of the record a capture duplicates, or null if it is not a revisit."""
    keyed = captures.withColumn("key", F.xxhash64("digest"))
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    originals = (
        keyed.where(F.length("payload") >= min_bytes)
        .groupBy("key", "digest")
        .agg(
            F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("copies")
        )
    )
    duplicate_digests = materialize_table(originals.where("copies > 1").drop("copies"))
    joined = skew_join(keyed, duplicate_digests, ["key", "digest"])
    return joined.withColumn("original", F.nullif("original", "record_id"))


def _record_id(*cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    digest = F.md5(F.to_json(F.struct(*cols)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_by_size(data: Column, size: int) -> Column:
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(size)
    )
    return F.transform(start_positions, lambda start: F.substring(data, start, size))


def _encode_chunked(payload: Column) -> Column:
    def encode_chunk(chunk: Column) -> Column:
        parts = F.hex(F.length(chunk)), chunk.cast("string"), F.lit("")
        return F.when(F.length(chunk) > 0, F.concat_ws("\r\n", *parts))

    return F.concat_ws(
        "",
        F.transform(_split_by_size(payload, _CHUNK_BYTES), encode_chunk),
        F.lit("0\r\n\r\n"),
    )


def _format_record(warc_date: str, segment_bytes: int) -> Column:
    segment_index = F.col("place")
    total_bytes = F.col("total")
    record_id = F.col("record_id")
    is_first = segment_index == 0
    is_last = (segment_index + 1) * segment_bytes >= total_bytes
    record_type = F.when(~is_first, "continuation").when(
        F.col("original").isNotNull(), "revisit"
    )
    fields = {
        "WARC-Type": record_type.otherwise("response"),
        "WARC-Record-ID": F.when(is_first, record_id).otherwise(
            _record_id(record_id, segment_index)
        ),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.replace("url", F.lit(" "), F.lit("%20")),
        "WARC-Payload-Digest": F.when(is_first, F.concat(F.lit("sha256:"), "digest")),
        "WARC-Refers-To": F.col("original"),
        "WARC-Profile": F.when(
            F.col("original").isNotNull(),
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Segment-Number": F.when(~(is_first & is_last), segment_index + 1),
        "WARC-Segment-Origin-ID": F.when(~is_first, record_id),
        "WARC-Segment-Total-Length": F.when(~is_first & is_last, total_bytes),
        "Page-ID": F.when(is_first, F.col("page_id")),
        "Content-Type": F.when(is_first, "application/http;msgtype=response"),
        "Content-Length": F.length("part"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    block_lines = F.lit(""), F.col("part").cast("string"), F.lit("\r\n")
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, *block_lines).cast(
        "binary"
    )


def _map_binary(func: Callable[[bytes], bytes | None], column: Column) -> Column:
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (func(value.as_py()) for value in batch), pa.binary(), size=len(batch)
        )

    return F.arrow_udf(apply_to_batch, "binary")(column)


def _parse_record_batches(segmented: bool, files: Batches) -> Batches:
    """Yield size-bounded batches of segments if `segmented`, otherwise of unsegmented records."""
    schema = pa.schema({"header": pa.string(), "block": pa.binary()})
    headers, blocks, buffered_bytes = [], [], 0
    for content in (content for batch in files for content in batch["content"]):
        for header, block in split_records(content.as_py()):
            if bool(_IS_SEGMENT.search(header)) == segmented:
                headers.append(header)
                blocks.append(block)
                buffered_bytes += len(header) + len(block or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch([headers, blocks], schema)
                headers, blocks, buffered_bytes = [], [], 0
    yield pa.record_batch([headers, blocks], schema)


def _header_field(name: str) -> Column:
    """Extract the value of a header field, or null if it is absent."""
    matches = F.regexp_extract_all("header", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)"))
    return F.rtrim(F.get(matches, 0))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble records as `(header, block, segments, problem)`, one per copy of a first segment."""
    deduplicated = segments.groupBy(
        F.coalesce(
            _header_field("WARC-Segment-Origin-ID"), _header_field("WARC-Record-ID")
        ).alias("origin"),
        _header_field("WARC-Segment-Number").try_cast("int").alias("number"),
    ).agg(
        F.min(F.struct("header", "block")).alias("record"), F.count("*").alias("copies")
    )
    deduplicated = deduplicated.select("origin", "number", "copies", "record.*")
    segment_struct = F.struct("number", "copies", "header", "block")
    records = deduplicated.groupBy("origin").agg(
        F.array_sort(F.collect_list(segment_struct)).alias("parts"),
        F.max(_header_field("WARC-Segment-Total-Length").try_cast("long")).alias(
            "declared"
        ),
        F.sum(F.length("block")).alias("found"),
    )
    validated = records.selectExpr(
        "parts",
        """CASE
            WHEN declared IS NULL OR parts.number != sequence(1, size(parts)) THEN 'missing segment'
            WHEN declared != found THEN 'wrong total length'
        END AS problem""",
        "explode(sequence(1, parts[0].copies))",
    )
    concat_blocks_sql = "binary(array_join(CAST(parts.block AS array<string>), ''))"
    return validated.selectExpr(
        "parts[0].header AS header",
        f"if(problem IS NULL, {concat_blocks_sql}, NULL) AS block",
        "size(parts) AS segments",
        "problem",
    )
