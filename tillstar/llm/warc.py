"""Write web pages as WARC transactions and assemble WARC records into one nested row per capture."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    format_string,
    get,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.columns import carried, utf8_bytes
from tillstar.llm.warc_files import record, write_records
from tillstar.operators.lookup import lookup_join
from tillstar.operators.rows import first_per_key
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import scratch_scope, stage

# The WARC 1.1 profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Record types that hold the captured content.
_CAPTURE_RECORD_TYPES = ("response", "revisit", "resource")

_PAYLOAD_FIELDS = ("payload", "payload_bytes", "payload_digest")


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Archive pages (page_id, url, html) in a new folder, each as a request, a response and a metadata record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored and the
    others become revisit records. The metadata record contains the page id. Null html becomes an empty payload,
    a null url omits the target URI, and whitespace and control characters in a url are percent-encoded. Pages
    with a null id are always stored in full. Duplicate rows are written with the same record ids, which
    ``assemble_captures`` deduplicates. Other columns are ignored. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        col("page_id").cast("long"),
        _escape_uri(col("url")).alias("url"),
        utf8_bytes("html").alias("payload"),
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    # Derive record ids deterministically from the page so that task retries write the same ids.
    page_hash = md5(to_json(struct("page_id", "url", "digest")))
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_scope(spark):
        candidates = payloads.where(
            (octet_length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        digests = stage(
            candidates.select("digest", "page_id", page_hash.alias("identity"))
        )
        originals = digests.groupBy("digest").agg(
            F.min(struct("page_id", "identity")).alias("original"),
            count("*").alias("n"),
        )
        joined = lookup_join(
            payloads,
            stage(originals.where("n > 1").drop("n")),
            ["digest"],
            "left",
            keys_from=digests,
        )
        original_hash = when(
            col("page_id") > col("original.page_id"), col("original.identity")
        )
        captures = joined.select(
            "page_id",
            "url",
            "digest",
            page_hash.alias("identity"),
            original_hash.alias("revisited"),
            when(original_hash.isNull(), col("payload"))
            .otherwise(lit(b""))
            .alias("stored"),
            octet_length("payload").alias("n_bytes"),
        )
        write_records(
            captures.repartition(get_shuffle_partitions(spark), "identity").select(
                *_build_transaction_records(warc_date)
            ),
            folder,
        )


def assemble_captures(records: DataFrame, max_members: int = 1000) -> DataFrame:
    """Return one row per capture: capture_id, part, ``response``, and arrays of ``requests`` and ``metadata``.

    ``records`` must have record_id, record_type and concurrent_to. All columns become fields of the nested
    records, so drop unneeded ones first. ``response`` is a response, revisit or resource record. Other records
    belong to it if they are linked by concurrent_to in either direction, directly or through one other record.
    A record that matches several captures is assigned to the smallest id. Unmatched records and records with no
    id get their own row, with non-request types under ``metadata``. Records are deduplicated by id.

    A capture with more than ``max_members`` request and metadata records overflows into rows with ``part``
    1, 2 and so on, whose ``response`` is null. Empty input produces no rows.
    """
    record_id = coalesce(
        "record_id", concat(lit("urn:md5:"), md5(to_json(carried(records, None, []))))
    )
    nested = records.select(
        record_id.alias("id"), carried(records, None, []).alias("record")
    )
    is_response = coalesce(
        col("record.record_type").isin(*_CAPTURE_RECORD_TYPES), lit(False)
    )
    nested = stage(nested.withColumn("is_response", is_response))

    members = stage(_members(nested))
    part_counts = members.groupBy("capture_id").agg(
        ceil(count("*") / max_members).alias("n_parts")
    )
    members = lookup_join(
        members, stage(part_counts.where("n_parts > 1")), ["capture_id"], "left"
    )
    part = zeroifnull(pmod(xxhash64("id"), "n_parts")).cast("int")
    deduped = first_per_key(nested, ["id"], desc("is_response"), xxhash64("record"))
    assigned = deduped.join(members, "id", "left").withColumns(
        {"capture_id": coalesce("capture_id", "id"), "part": part}
    )

    def collect_records(condition: Column) -> Column:
        return sort_array(
            collect_list(when(condition, struct("id", "record")))
        ).getField("record")

    is_request = col("record.record_type").eqNullSafe("request")
    return assigned.groupBy("capture_id", "part").agg(
        get(collect_records(col("is_response")), 0).alias("response"),
        collect_records(is_request).alias("requests"),
        collect_records(~col("is_response") & ~is_request).alias("metadata"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Populate each revisit's payload, size and digest from the response it refers to.

    That response's metadata is added as ``original_metadata``, which is null for other captures. If the
    response is missing from ``captures``, the revisit's payload, size and digest are null.
    """
    captures = stage(captures)
    payload_fields = [
        name
        for name in _PAYLOAD_FIELDS
        if name in captures.schema["response"].dataType.names
    ]
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit).withColumn(
        "original_id", col("response.refers_to")
    )
    originals = captures.where(~is_revisit & col("response").isNotNull()).select(
        col("capture_id").alias("original_id"),
        struct(*[f"response.{name}" for name in payload_fields]).alias("original"),
        col("metadata").alias("original_metadata"),
    )
    originals = stage(
        originals.join(revisits.select("original_id").distinct(), "original_id", "semi")
    )
    response = col("response")
    for name in payload_fields:
        response = response.withField(name, col(f"original.{name}"))
    resolved = lookup_join(revisits, originals, ["original_id"], "left").withColumn(
        "response", response
    )
    resolved = resolved.select(*captures.columns, "original_metadata")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def metadata_value(metadata: Column | str, name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records."""
    fields = flatten(array_compact(transform(metadata, lambda entry: entry["fields"])))
    return get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _members(nested: DataFrame) -> DataFrame:
    """Return (id, capture_id) for each non-response record within two concurrent_to hops of a response."""
    references = nested.select("id", explode("record.concurrent_to").alias("other"))
    edges = references.selectExpr(
        "inline(array(struct(id, other), struct(other AS id, id AS other)))"
    )
    responses = nested.where("is_response").select("id").distinct()
    edges = stage(edges.join(responses, "id", "anti"))

    def assign_capture_ids(edges: DataFrame, targets: DataFrame) -> DataFrame:
        matched = edges.join(targets.withColumnRenamed("id", "other"), "other")
        return matched.groupBy("id").agg(F.min("capture_id").alias("capture_id"))

    direct_members = stage(
        assign_capture_ids(edges, responses.withColumn("capture_id", col("id")))
    )
    return direct_members.union(
        assign_capture_ids(edges.join(direct_members, "id", "anti"), direct_members)
    )


def _build_transaction_records(warc_date: str) -> list[Column]:
    """Build the request, response and metadata record columns for a capture row."""

    def build_record_id(role: str, hash_column: str = "identity") -> Column:
        hex_digest = md5(concat(lit(role), hash_column))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    def build_common_headers(
        role: str, record_type: Column, content_type: str
    ) -> dict[str, Column]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(role),
            "WARC-Date": lit(warc_date),
            "WARC-Target-URI": col("url"),
            "Content-Type": lit(content_type),
        }

    def format_block(template: str, *values: Column) -> Column:
        format_args = [coalesce(value.cast("string"), lit("")) for value in values]
        return format_string(template, *format_args).cast("binary")

    is_revisit = col("revisited").isNotNull()
    host, path = (
        regexp_extract("url", r"^(?:[^:/?#]+://([^/?#]*))?/?([^#]*)", group)
        for group in (1, 2)
    )
    request = record(
        build_common_headers(
            "request", lit("request"), "application/http; msgtype=request"
        ),
        format_block("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", path, host),
    )
    http_header = format_block(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        col("n_bytes"),
    )
    response = record(
        {
            **build_common_headers(
                "response",
                when(is_revisit, "revisit").otherwise("response"),
                "application/http; msgtype=response",
            ),
            "WARC-Concurrent-To": build_record_id("request"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": build_record_id("response", "revisited"),
        },
        concat(http_header, "stored"),
    )
    metadata = record(
        {
            **build_common_headers(
                "metadata", lit("metadata"), "application/warc-fields"
            ),
            "WARC-Concurrent-To": build_record_id("response"),
        },
        format_block("page-id: %s\r\n", col("page_id")),
    )
    return [
        request.alias("request"),
        response.alias("response"),
        metadata.alias("metadata"),
    ]


def _escape_uri(url: Column) -> Column:
    """Percent-encode characters that would break a header line."""
    unsafe_pattern = r"[\x00-\x20\x7F<>]"

    def escape_char(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    return when(
        url.rlike(unsafe_pattern),
        array_join(transform(split(url, ""), escape_char), ""),
    ).otherwise(url)
