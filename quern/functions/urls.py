"""RFC 3986 URL resolution. Avoids ``urllib``, which drops empty path segments and empty queries."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from quern.functions.numeric import ColumnOrName

ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+"
URL_PARTS_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
)


def extract_origin(url: ColumnOrName) -> Column:
    """Extract the scheme and host of a URL, or an empty string if they are missing."""
    return regexp_extract(url, ORIGIN_PATTERN, 0)


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` and return the absolute URL without its fragment."""
    scheme, host, path, query = URL_PARTS_PATTERN.match(link).groups("")
    base_scheme, base_host, base_path, base_query = URL_PARTS_PATTERN.match(
        base_url
    ).groups("")
    if scheme or host:
        return (scheme or base_scheme) + host + _remove_dot_segments(path) + query
    if not path:
        return base_scheme + base_host + base_path + (query or base_query)
    if not path.startswith("/"):
        base_dir = base_path[: base_path.rfind("/") + 1]
        path = (base_dir or ("/" if base_host else "")) + path
    return base_scheme + base_host + _remove_dot_segments(path) + query


def _remove_dot_segments(path: str) -> str:
    segments, resolved = path.split("/"), []
    for segment in segments:
        if segment not in (".", ".."):
            resolved.append(segment)
        elif segment == ".." and resolved not in ([], [""]):
            resolved.pop()
    return "/".join([*resolved, ""] if segments[-1] in (".", "..") else resolved)
