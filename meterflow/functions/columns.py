"""Column-level rules used across jobs. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default client scope of a billing run: lower bound inclusive, upper bound
# exclusive, and the house account that is never billed.
SCOPE_LOWER = 10000
SCOPE_UPPER = 20030
HOUSE_ACCOUNT = "10000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_int(client_number) -> Column:
    """The client number as a long when, trimmed of spaces, it is all digits; else null."""
    trimmed = F.trim(_col(client_number))
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("bigint"))


def in_scope(client_number, lower: int = SCOPE_LOWER, upper: int = SCOPE_UPPER,
             house: str = HOUSE_ACCOUNT) -> Column:
    """True for client numbers a billing run covers (never null)."""
    n = client_int(client_number)
    keep = (n >= F.lit(lower)) & (n < F.lit(upper)) & (n != F.lit(int(house)))
    return F.coalesce(keep, F.lit(False))


def minutes_of(seconds) -> Column:
    """Seconds rounded up to whole minutes (null stays null): 0 -> 0, 60 -> 1, 61 -> 2."""
    return F.ceil(_col(seconds) / F.lit(60)).cast("bigint")


def month_label(ts) -> Column:
    """'yyyy-MM' of a timestamp or date in the session zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")


def int_literal(text) -> Column:
    """Text that is an integer literal as a long, else null ('120.5' is null)."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def blank_to_null(text) -> Column:
    t = _col(text)
    return F.when(t != F.lit(""), t)


def url_slug(url) -> Column:
    """First segment of a URL's path, '' when the URL is null, empty or has no path.

    The path is what follows 'scheme://host' up to any '?' or '#'; leading and
    trailing '/' are stripped and the text before the next '/' is the slug.
    Case and inner spaces are kept. Without a scheme and host there is no slug.
    """
    u = _col(url)
    path = F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+([^?#]*)", 1)
    stripped = F.regexp_replace(path, r"^/+|/+$", "")
    return F.coalesce(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit(""))
