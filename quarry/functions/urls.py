"""URL parts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" authority, then the path up to the first '?' or '#'
_PATH_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def url_path(url: Column) -> Column:
    """Path of ``url``: '/' when empty, one trailing '/' dropped unless it is '/'."""
    raw = F.regexp_extract(url, _PATH_RE, 1)
    return (F.when(url.isNull(), F.lit(None))
            .when(raw == "", F.lit("/"))
            .when((F.length(raw) > 1) & raw.endswith("/"), F.regexp_replace(raw, "/$", ""))
            .otherwise(raw))


def query_param(url: Column, name: str) -> Column:
    """First non-empty value of query parameter ``name`` (after '?' or '&'), else null."""
    value = F.regexp_extract(url, rf"[?&]{name}=([^&#]+)", 1)
    return F.when(value != "", value)


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url`` without user information or port; null if none."""
    host = F.try_parse_url(url, F.lit("HOST"))
    return F.when(host != "", F.lower(host))
