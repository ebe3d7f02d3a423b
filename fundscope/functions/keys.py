"""Column expressions for the warehouse's dirty text keys, flags, dates and labels.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"

# Flag texts that read as true, compared after lower-casing (no trimming).
TRUE_FLAGS = ["t", "true", "1", "yes"]

# Fallback display labels by the first character of a normalised id.
KIND_LABELS = {"f": "Financial org ", "c": "Company ", "p": "Person "}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Strip outer U+0020 spaces only; tabs, NBSP and other white space stay."""
    return F.btrim(_c(col), F.lit(" "))


def light_key(col: Column | str, trim: bool = True) -> Column:
    """Outer spaces removed (optional), NBSP deleted, lower-cased; tabs stay."""
    c = trim_spaces(col) if trim else _c(col)
    return F.lower(F.replace(c, F.lit(NBSP), F.lit("")))


def norm_id(col: Column | str) -> Column:
    """The warehouse's id normaliser, applied in this order: trim outer spaces,
    delete NBSP, delete control characters U+0000-U+001F and U+007F, lower-case.

    A space shielded by an outer NBSP or tab survives the trim.
    """
    c = F.replace(trim_spaces(col), F.lit(NBSP), F.lit(""))
    c = F.regexp_replace(c, r"[\x00-\x1F\x7F]", "")
    return F.lower(c)


NORM_ID_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION norm_id(s STRING) RETURNS STRING RETURN "
    "lower(regexp_replace(replace(btrim(s, ' '), chr(160), ''), '[\\\\x00-\\\\x1F\\\\x7F]', ''))"
)


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL or ''; padded text is kept."""
    return F.nullif(_c(col), F.lit(""))


def first_filled(*cols: Column | str) -> Column:
    """The first argument that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def display_name(*cols: Column | str) -> Column:
    """First of the columns that is non-blank once outer spaces are removed, trimmed."""
    return F.coalesce(*[blank_to_null(trim_spaces(c)) for c in cols])


def id_field(col: Column | str, n: int = 2) -> Column:
    """The n-th ':'-separated field of an id, '' when absent."""
    return F.split_part(_c(col), F.lit(":"), F.lit(n))


def kind_label(col: Column | str) -> Column:
    """'Financial org N', 'Company N' or 'Person N' from the first character, else the id."""
    c = _c(col)
    first = F.left(c, F.lit(1))
    expr = None
    for kind, label in KIND_LABELS.items():
        branch = F.concat(F.lit(label), id_field(c))
        expr = F.when(first == kind, branch) if expr is None else expr.when(first == kind, branch)
    return expr.otherwise(c)


def parse_flag(col: Column | str) -> Column:
    """True exactly for t, true, 1 or yes in any case; everything else (NULL, y,
    padded text) is false."""
    return F.coalesce(F.lower(_c(col)).isin(TRUE_FLAGS), F.lit(False))


ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
US_DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
SLASH_ISO_DATE_RE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def parse_date_any(col: Column | str) -> Column:
    """Date from text in one of three shapes, outer spaces ignored: 'YYYY-MM-DD'
    (optionally followed by ' HH:MM:SS'), else 'MM/DD/YYYY', else 'YYYY/MM/DD'.
    Anything else, impossible dates included, gives NULL."""
    s = trim_spaces(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))
    return F.coalesce(
        F.when(s.rlike(ISO_DATE_TIME_RE), F.try_to_date(F.left(s, F.lit(10)), "yyyy-MM-dd")),
        F.when(s.rlike(US_DATE_RE), F.try_to_date(s, "MM/dd/yyyy")),
        F.when(s.rlike(SLASH_ISO_DATE_RE), F.try_to_date(s, "yyyy/MM/dd")),
    )


def iso_date_only(col: Column | str) -> Column:
    """Date when the text is exactly 'YYYY-MM-DD' (nothing before or after), else NULL."""
    s = _c(col)
    return F.when(s.rlike(ISO_DATE_RE), F.try_to_date(s, "yyyy-MM-dd"))


def country_or_unknown(col: Column | str, unknown: str = "UNK") -> Column:
    """The country code, or a placeholder when NULL or ''."""
    return F.coalesce(blank_to_null(col), F.lit(unknown))


def company_ref(col: Column | str, kind: str = "c") -> Column:
    """A normalised reference; digits alone, N, become ``c:N`` (or another ``kind``)."""
    ref = norm_id(col)
    return F.when(ref.rlike(r"^[0-9]+\z"), F.concat(F.lit(f"{kind}:"), ref)).otherwise(ref)
