"""Parts of URLs as column expressions.

The functions take text as logged, so they never fail: what a URL lacks reads
as '' or NULL, as each function says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_value(value: Column | str) -> Column:
    """URL-decoded text of a query value, '+' read as a space.

    A value with a broken escape, or with bytes that aren't UTF-8, stays as written.
    """
    v = _c(value)
    decoded = F.try_url_decode(v)
    replaced = F.contains(decoded, F.lit("�")) & ~F.upper(v).contains("%EF%BF%BD") & ~v.contains("�")
    return F.when(v.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | replaced, v).otherwise(decoded)


def query_value(url: Column | str, name: str) -> Column:
    """Decoded value of the first query parameter called exactly ``name``; '' if it is missing or has no value."""
    before_fragment = F.substring_index(_c(url), "#", 1)
    query = F.regexp_extract(before_fragment, r"(?s)\?(.*)", 1)
    pair = rf"&{re.escape(name)}(?:=([^&]*))?(?:&|\z)"
    return decode_value(F.regexp_extract(F.concat(F.lit("&"), query), pair, 1))


def url_host(url: Column | str) -> Column:
    """Host of a URL in lower case, without user and port; '' if there is none."""
    host = F.regexp_extract(_c(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    return F.lower(host)


def page_path(url: Column | str) -> Column:
    """Path of a page: no scheme, host, query or fragment; '/' if nothing is left."""
    plain = F.regexp_extract(_c(url), r"^[^?#]*", 0)
    path = F.regexp_replace(plain, r"(?s)^.*?://[^/]*", "")
    return F.when(path == "", F.lit("/")).otherwise(path)
