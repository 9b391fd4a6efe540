"""Name handling: normalising, joining and quoting catalog object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim(c) -> Column:
    """Without white space at both ends; NULL stays NULL."""
    return F.btrim(col(c), F.lit(" \t\n\r\x0b\x0c"))


def trim_lower(c) -> Column:
    """Trim white space at both ends and lower-case; NULL stays NULL."""
    return F.lower(trim(c))


def join_parts(*parts) -> Column:
    """Join name parts with '.', as given, a NULL part written as ''."""
    return F.concat_ws(".", *[F.coalesce(col(p), F.lit("")) for p in parts])


def join_normalised(*parts) -> Column:
    """Join trimmed, lower-cased parts with '.', a NULL part written as ''."""
    return F.concat_ws(".", *[F.coalesce(trim_lower(p), F.lit("")) for p in parts])


def source_name(prefix: str = "source") -> Column:
    return join_parts(f"{prefix}_catalog", f"{prefix}_database", f"{prefix}_table")


def drop_first_part(c) -> Column:
    """``catalog.db.name`` -> ``db.name``."""
    return F.regexp_replace(col(c), r"^[^.]*\.", "")


def needs_quotes(part) -> Column:
    """A part is quoted when it has a character outside a-z, 0-9, '_' or starts with a digit."""
    p = col(part)
    return p.rlike(r"[^a-z0-9_]") | p.rlike(r"^[0-9]")


def quote_part(part) -> Column:
    """Backtick a name part where SQL needs it, doubling inner backticks."""
    p = col(part)
    return F.when(needs_quotes(p), F.concat(F.lit("`"), F.replace(p, F.lit("`"), F.lit("``")), F.lit("`"))).otherwise(p)


def quoted_name(*parts) -> Column:
    return F.concat_ws(".", *[quote_part(p) for p in parts])
