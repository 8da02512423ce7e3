"""Resolve a crawl's "not modified" revisit records to their original content.

These records have no payload. They indicate that the page is unchanged since the crawler last fetched
it in full, so the capture is reconstructed following HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    transform,
    trim,
    try_url_decode,
    upper,
    when,
)

from eventlens.folders import Workspace
from eventlens.operators.ordered import OrderedGroups, max_before

# Query parameters used only for referral tracking.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Hop-by-hop headers and headers that describe the stored payload are never updated from a 304.
PROTECTED_HEADERS = (
    *(
        "content-length",
        "content-encoding",
        "content-range",
        "content-type",
        "content-md5",
    ),
    *(
        "connection",
        "keep-alive",
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
    ),
    *("proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"),
)

# Percent-encoded unreserved characters (letters, digits and - . _ ~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"
_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
_URL_PATTERN = r"^\s*<?(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#>\s]*)([^?#>]*)(?:\?([^#>]*))?"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the payload of the latest preceding full response for its URL.

    ``records`` is the output of :func:`~eventlens.llm.warc.parse_warc`. A revisit is included if it has
    the server-not-modified profile or status 304. A full response has status 200 and is not truncated.
    Returns ``record_id, url, canonical_url, captured_at, outcome, response_id, response_at, headers,
    payload``, where ``outcome`` is one of:

    - ``resolved``: the ETags match (falling back to Last-Modified if either is missing), or the revisit
      has neither validator. Only this outcome populates ``payload`` and ``headers``. The revisit's
      headers override the response's, except for ``PROTECTED_HEADERS``.
    - ``validator_mismatch``: the page has changed since that response.
    - ``unverifiable``: the revisit has a validator, but the response has none of the same type.
    - ``no_earlier_response``: no full response precedes the revisit, or its URL or timestamp is missing.

    Captures are merged into one timeline per URL, and hot keys are split into segments. Payloads are
    excluded from that scan and joined back afterwards. A response must be strictly earlier than the revisit,
    and timestamp ties between responses go to the largest record id. Duplicate revisits each produce a row,
    and duplicate responses cause no join fan-out. Null headers are treated as empty. Other columns are ignored.
    """
    is_revisit = "record_type = 'revisit' AND (endswith(profile, '/server-not-modified') OR status = 304)"
    is_full_response = "record_type = 'response' AND status = 200 AND truncated IS NULL"
    workspace = Workspace(records.sparkSession, "revisits")
    captures = workspace.save(
        records.where(f"({is_revisit}) OR ({is_full_response})").select(
            "record_id",
            "url",
            canonical_url("url").alias("canonical_url"),
            "captured_at",
            expr("record_type = 'response' AS is_full"),
            regexp_replace(_get_header("etag"), "^W/", "").alias("etag"),
            _get_header("last-modified").alias("modified"),
            expr("coalesce(headers, array()) AS headers"),
            "payload",
            monotonically_increasing_id().alias("row"),
        )
    )
    timeline = captures.drop("payload").where(
        "NOT is_full OR (canonical_url IS NOT NULL AND captured_at IS NOT NULL)"
    )
    timeline = timeline.withColumn("headers", expr("if(is_full, NULL, headers)"))
    latest_response = max_before(
        "if(is_full, struct(captured_at, record_id, etag, modified, row), NULL)"
    )
    outcome_expr = """CASE
        WHEN latest IS NULL THEN 'no_earlier_response'
        WHEN etag IS NULL AND modified IS NULL THEN 'resolved'
        ELSE CASE coalesce(etag = latest.etag, modified = latest.modified)
            WHEN true THEN 'resolved' WHEN false THEN 'validator_mismatch' ELSE 'unverifiable' END END"""
    revisits = (
        OrderedGroups(timeline, ["canonical_url"], ["captured_at", "is_full", "row"])
        .scan(timeline, latest=latest_response)
        .where("NOT is_full")
        .withColumn("outcome", expr(outcome_expr))
        # Unresolved revisits use their own row id as the join key: it matches no response and avoids null-key skew.
        .withColumn("wanted", expr("if(outcome = 'resolved', latest.row, row)"))
    )
    responses = captures.where("is_full").selectExpr(
        "row AS wanted", "headers AS stored", "payload"
    )
    return revisits.join(responses, "wanted", "left").select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "outcome",
        col("latest.record_id").alias("response_id"),
        col("latest.captured_at").alias("response_at"),
        _merge_headers(col("stored"), col("headers")).alias("headers"),
        "payload",
    )


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lowercases the scheme and host, and strips credentials, the default port, the fragment and parameters
    matching ``TRACKING_PARAM_PATTERN``. The remaining parameters are sorted and an empty path becomes ``/``.
    Percent-encoding and the ``.`` and ``..`` segments are normalized (RFC 3986, 6.2.2). Path case is
    preserved, and ``http`` and ``https`` remain distinct, as they may serve different content.
    """
    url = trim(url, lit(" \t\r\n"))
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)),
        r"^(http://.*):80$|^(https://.*):443$",
        "$1$2",
    )
    parameters = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    base_url = concat(origin, _remove_dot_segments(_normalize_percent_encoding(path)))
    full_url = concat_ws("?", base_url, array_join(sort_array(parameters), "&"))
    return when(url != "", rtrim(full_url, lit("?")))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters in a single pass and uppercase the remaining escapes."""

    def normalize_leading_escape(part: Column) -> Column:
        escape = upper(regexp_extract(part, f"^{_ESCAPE_PATTERN}", 0))
        normalized = when(
            escape.rlike(_UNRESERVED_ESCAPE_PATTERN), try_url_decode(escape)
        ).otherwise(escape)
        return concat(normalized, substr(part, length(escape) + 1))

    return array_join(
        transform(split(text, f"(?={_ESCAPE_PATTERN})"), normalize_leading_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in an absolute or empty ``path``. At the root, ``..`` is a no-op."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    terminated_path = regexp_replace(path, r"^$|/\.\.?$", "$0/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/([^/]*)")), lit(""), apply_segment
    )


def _get_header(name: str) -> Column:
    """Return the value of the first header whose lowercased name equals ``name``."""
    return get(F.filter("headers", lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    def normalize_name(header: Column) -> Column:
        return lower(header["name"])

    # The ``Connection`` header lists additional hop-by-hop headers.
    hop_by_hop_names = array_join(
        F.filter(
            revisit_headers, lambda header: normalize_name(header) == "connection"
        )["value"],
        ",",
    )
    protected_names = concat(
        lit(list(PROTECTED_HEADERS)), split(lower(hop_by_hop_names), r"\s*,\s*")
    )
    updated_names = array_except(
        array_compact(transform(revisit_headers, normalize_name)), protected_names
    )
    # Wrap the names in a one-element array so they are computed once per row, not once per header.
    return transform(
        array(updated_names),
        lambda names: concat(
            F.filter(
                stored_headers,
                lambda header: ~array_contains(names, normalize_name(header)),
            ),
            F.filter(
                revisit_headers,
                lambda header: array_contains(names, normalize_name(header)),
            ),
        ),
    )[0]
