"""Text columns: message payloads and the one-line mention format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column | str = "value") -> Column:
    """A binary message value as UTF-8 text.

    Each invalid byte sequence becomes U+FFFD; a null value stays null, an
    empty value becomes ``""``, and nothing is trimmed (a byte-order mark
    stays as U+FEFF).
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def format_mention(mtime: Column | str = "mtime", city: Column | str = "city",
                   country: Column | str = "country",
                   urlkey: Column | str = "urlkey") -> Column:
    """Render a mention as ``mtime = M, city = C, country = K, urlkey = U``.

    Values are shown as stored, and a null as the word ``null``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (mtime, city, country, urlkey)]
    return F.concat(
        F.lit("mtime = "), _shown(cols[0]),
        F.lit(", city = "), _shown(cols[1]),
        F.lit(", country = "), _shown(cols[2]),
        F.lit(", urlkey = "), _shown(cols[3]),
    )
