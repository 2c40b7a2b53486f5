"""Web archive that stores every payload once, addressed by its SHA-256 digest.

An archive has two tables.  ``payloads`` holds the distinct bodies by digest,
``records`` the exact WARC and HTTP headers of every capture.  Original records
are rebuilt by joining the two, after each payload was checked against its
digest.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(key: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), key.cast("string"), F.lit(">"))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit("")) for name, value in fields])


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Archive every row of ``pages`` that has an id as one WARC record under ``path``.

    Of equal payloads of at least ``min_revisit_bytes`` the smallest id becomes a
    ``response`` and the others ``revisit`` records that refer to it; smaller
    ones are all responses.  A null body is an empty payload, a null address
    gives no target header, and line breaks in an address are escaped.
    """
    when = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(quoted(body_col), F.lit("")).cast("binary")
    captures = pages.where(quoted(id_col).isNotNull()).select(
        quoted(id_col).alias("id"), quoted(url_col).cast("string").alias("url"), F.sha2(body, 256).alias("digest"), body.alias("payload")
    )
    write_table(captures.select("digest", "payload").dropDuplicates(["digest"]), posixpath.join(path, "payloads"))

    listed = captures.select("id", "url", "digest", F.octet_length("payload").alias("bytes"))
    repeated = (
        listed.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # From a table of its own, the join can split a payload that is everywhere between tasks.
    repeated = write_table(repeated, fresh_dir(pages.sparkSession, "repeated-payloads"))
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}"), _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(END))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _headers(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", _record_uri(F.col("id"))),
            ("WARC-Date", F.lit(when)),
            ("WARC-Target-URI", address),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _record_uri(F.col("first")))),
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("Content-Length", F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))),
        ),
        F.lit(END),
    )
    records = listed.join(repeated, "digest", "left").withColumn("http", http).select("digest", warc.alias("warc_header"), F.col("http").alias("http_header"))
    write_table(records, posixpath.join(path, "records"))


def header_field(header: str, name: str) -> Column:
    """Value of a header field, null where it is missing.  Only a line feed ends a line."""
    return F.nullif(F.regexp_extract(header, rf"(?md)^{name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``record_id, record_type, refers_to, url, payload_digest, payload, record``.

    ``payload`` is the full body, of revisits too; ``record`` has the bytes of
    the original record, which for a revisit end after the HTTP header.  A
    payload that does not match its digest stops the job.
    """
    stored = spark.read.parquet(posixpath.join(path, "payloads"))
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))).cast("binary")
    checked = stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"))
    records = spark.read.parquet(posixpath.join(path, "records"))
    key = r"^<urn:capture:(.*)>$"
    own_body = F.when(header_field("warc_header", "WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    head = F.concat("warc_header", "http_header").cast("binary")
    return records.join(checked, "digest").select(
        F.regexp_extract(header_field("warc_header", "WARC-Record-ID"), key, 1).alias("record_id"),
        header_field("warc_header", "WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("warc_header", "WARC-Refers-To"), key, 1).alias("refers_to"),
        header_field("warc_header", "WARC-Target-URI").alias("url"),
        F.substring_index(header_field("warc_header", "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        "payload",
        F.concat(head, own_body, F.lit(END * 2).cast("binary")).alias("record"),
    )
