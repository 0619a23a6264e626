"""Text column expressions: tokens, case folding and document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and ideographic space are not delimiters.
DELIMITER_CLASS = "[ \\t\\n\\r\\f]"
_TOKEN_RUN = "[^ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the maximal runs of non-delimiter characters of ``text``.

    Matching token runs (rather than splitting on delimiter runs) never
    yields an empty token, even for leading or trailing delimiters. A null
    text gives a null array, which ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(_col(text), F.lit(_TOKEN_RUN), 0)


def lowercase(text: Column | str) -> Column:
    """Unicode default lower-casing, whatever the locale of the JVM; null stays null.

    ``lower`` follows that locale unless the text has a collation. The result
    is a plain string again, so words compare by their bytes.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def collection_of(doc_path: Column | str) -> Column:
    """The path segment right after ``/data/corpus/``; empty when absent."""
    return F.regexp_extract(_col(doc_path), "/data/corpus/([^/]*)", 1)


def file_doc_id(file_uri: Column | str) -> Column:
    """Full plain path of a file from Spark's ``_metadata.file_path`` URI.

    The URI is percent-encoded and carries a scheme (``file:/a%20b``). The
    scheme and any authority are removed, then the rest is decoded. A literal
    ``+`` is protected first because ``url_decode`` reads it as a space.
    """
    no_scheme = F.regexp_replace(
        _col(file_uri), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""
    )
    return F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))
