"""Resolve "not modified" WARC revisit records to their original responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    isnull,
    lit,
    lower,
    map_concat,
    map_entries,
    map_filter,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform_keys,
    trim,
    when,
    xxhash64,
)

from loadcube.operators.joins import join_salted
from loadcube.operators.ordering import aggregate_preceding_rows
from loadcube.workspace import stage

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored
# payload (RFC 9110, section 7.6.1, and RFC 9111, section 3.2).
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"
DEFAULT_PORT = r"^(http:.*):80$|^(https:.*):443$"
URL_PARTS = r"(?s)^(?:([^:/?#]+://)(?:[^/?#]*@)?([^/?#]*))?([^?#]*)\??([^#]*)"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Lowercases the scheme and host, sorts query parameters and replaces an empty path with `/`.
    Strips credentials, default ports, tracking parameters and the fragment. Blank URLs become null.
    """
    url = nullif(trim(url), lit(""))
    scheme, host, path, query = (
        regexp_extract(url, URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(lower(concat(scheme, host)), DEFAULT_PORT, "$1$2")
    params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
    )
    query_string = regexp_replace(array_join(sort_array(params), "&"), "^(?=.)", "?")
    return concat(origin, regexp_replace(path, "^$", "/"), query_string)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the latest earlier full response for its canonical URL.

    `records` is the output of `parse_archives`. It is scanned twice, so it should be materialized.
    A full response has status 200 and a payload; timestamp ties are broken by the highest id.

    Returns one row per revisit, including duplicates, with its `record_id`, `target_uri`,
    `canonical_url`, `warc_date`, `outcome`, and the response's `original_id` and `original_date`.
    The outcome is `resolved`, `no_original` (e.g. for a null URL or date), `mismatch` if a
    validator or the digest differs, or `unverified` if validators exist but cannot be compared.
    Resolved rows include the `payload` and the stored `http_headers`, with the updates that a 304
    is allowed to make.
    """
    is_full = (col("record_type") == "response") & (col("http_status") == 200)
    responses = records.filter(is_full & col("payload").isNotNull())
    not_modified = col("profile").endswith("/server-not-modified") | (
        col("http_status") == 304
    )
    revisits = records.filter((col("record_type") == "revisit") & not_modified)

    url = canonical_url(col("target_uri")).alias("canonical_url")
    headers = transform_keys(
        coalesce("http_headers", create_map()), lambda k, _: lower(k)
    )
    metadata_cols = ["record_id", "target_uri", "warc_date", "payload_digest"]
    capture_hash = xxhash64(*metadata_cols, map_entries(headers)).alias("capture")
    valid_responses = responses.filter(
        col("warc_date").isNotNull() & (trim("target_uri") != "")
    )
    pointer = struct("warc_date", "record_id", capture_hash).alias("pointer")
    timeline = revisits.select(url, *metadata_cols, headers.alias("fresh")).unionByName(
        valid_responses.select(url, "warc_date", pointer), allowMissingColumns=True
    )
    # Revisits have a null pointer, so they sort before responses with the same timestamp.
    order_cols = ["warc_date", "pointer", "record_id"]
    matched = aggregate_preceding_rows(
        timeline, ["canonical_url"], order_cols, F.max, "pointer", "latest"
    )
    join_keys = {
        "original_date": col("latest.warc_date"),
        "capture": col("latest.capture"),
    }
    keyed_revisits = stage(
        matched.filter("pointer is null").withColumns(join_keys).drop("pointer")
    )

    originals = valid_responses.select(
        col("warc_date").alias("original_date"),
        capture_hash,
        col("payload_digest").alias("stored_digest"),
        headers.alias("stored"),
        "payload",
    )
    joined = join_salted(
        keyed_revisits, originals, list(join_keys), "left", first_match=True
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", _revalidation_outcome()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        col("latest.record_id").alias("original_id"),
        "original_date",
        when(is_resolved, _merged_headers()).alias("http_headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _revalidation_outcome() -> Column:
    """Classify a revisit by payload digest and weak ETag match, falling back to Last-Modified."""
    etags = [
        regexp_replace(col(side)["etag"], "^W/", "") for side in ("fresh", "stored")
    ]
    dates = [col(side)["last-modified"] for side in ("fresh", "stored")]
    same_digest = col("payload_digest") == col("stored_digest")
    is_match = coalesce(etags[0] == etags[1], dates[0] == dates[1], same_digest)
    return (
        when(isnull("capture"), "no_original")
        .when(~is_match | ~same_digest, "mismatch")
        .when(is_match | isnull(coalesce(*etags, *dates)), "resolved")
        .otherwise("unverified")
    )


def _merged_headers() -> Column:
    hop_by_hop = split(lower(coalesce(col("fresh")["connection"], lit(""))), r"\s*,\s*")
    protected = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop)
    updates = map_filter("fresh", lambda name, _: ~array_contains(protected, name))
    unchanged = map_filter(
        "stored",
        lambda name, _: isnull(col("fresh")[name]) | array_contains(protected, name),
    )
    return map_concat(
        unchanged, map_filter(updates, lambda _, value: value.isNotNull())
    )
