"""Text column expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (Java regex \s: space, tab, line breaks).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Trim white space of any kind from both ends (``trim`` only trims spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_amount(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text to DECIMAL: trim white space, drop grouping commas, read as a
    decimal number rounded half up to ``scale`` places. Text that does not
    parse (empty text included) or does not fit gives null."""
    cleaned = F.regexp_replace(strip_space(c), ",", "")
    rounded = F.round(cleaned.try_cast("decimal(38,18)"), scale)
    return rounded.try_cast(f"decimal({precision},{scale})")


def decimal_text(c: Column) -> Column:
    """A decimal as plain text: all fraction digits of its scale, '-' when
    negative, no grouping; null stays null."""
    return c.cast("string")


def normalised_label(c: Column) -> Column:
    """Trim white space and lower-case (for status and level values)."""
    return F.lower(strip_space(c))


def split_protocol(c: Column) -> tuple[Column, Column]:
    """Split a URL text at the first '://' into (protocol, rest).

    Null or empty gives ('', ''); no separator gives ('', text); nothing is
    trimmed and case is kept; later '://' stay in the rest.
    """
    pos = F.instr(c, "://")
    empty = c.isNull() | (c == "")
    protocol = (F.when(empty, F.lit(""))
                .when(pos == 0, F.lit(""))
                .otherwise(F.substring_index(c, "://", 1)))
    rest = (F.when(empty, F.lit(""))
            .when(pos == 0, c)
            .otherwise(F.substr(c, pos + F.lit(3))))
    return protocol, rest


def website_host(c: Column) -> Column:
    """Host of a website text: trim, drop through the first '://', cut at the
    first '/', '?' or '#', lower-case, drop a leading 'www.'."""
    t = strip_space(c)
    after = F.when(F.instr(t, "://") > 0, F.substr(t, F.instr(t, "://") + F.lit(3))).otherwise(t)
    cut = F.regexp_extract(after, r"^([^/?#]*)", 1)
    low = F.lower(cut)
    return F.regexp_replace(low, r"^www\.", "")
