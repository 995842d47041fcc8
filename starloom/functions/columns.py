"""Column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark test or junk distributor accounts. A distributor whose
# name contains any of them (ignoring case), or has no name, is left out of the
# distribution-centre dimension.
EXCLUDED_DISTRIBUTOR_PATTERNS: tuple[str, ...] = ("Tech", "fjjdhrefc", "Test Distributor")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Comparison key for codes, national ids and statuses.

    The operational database compares text case-insensitively and ignores
    trailing spaces; leading spaces still count. ``lower(rtrim(x))`` gives the
    same equality and, unlike a collation, works with ``LIKE`` and hash
    aggregation.
    """
    return F.lower(F.rtrim(_col(c)))


def loose_text(c: str | Column) -> Column:
    """Lower-cased and trimmed on both sides: a label for grouping free text."""
    return F.lower(F.trim(_col(c)))


def status_key(c: str | Column) -> Column:
    """Normalised order or payment status for reports (trimmed, lower-cased)."""
    return loose_text(c)


def spaced_name_key(c: str | Column) -> Column:
    """Name comparison key: trimmed, inner runs of spaces collapsed, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), " +", " "))


def is_paid(status: str | Column, paid_value: str = "paid") -> Column:
    """True where a transaction status equals ``paid_value`` as the database compares it.

    ``'Paid'`` and ``'PAID '`` pass; ``' Paid'`` does not, because leading
    spaces count. NULL status gives NULL, which a filter treats as false.
    """
    return text_key(status) == F.lit(paid_value.lower().rstrip())


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last``, NULL when either part is NULL.

    ``concat`` propagates NULL like the database's ``+`` operator; an empty last
    name gives a trailing space.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def date_key(ts: str | Column) -> Column:
    """Eight-character ``yyyyMMdd`` text key of a timestamp's calendar date."""
    return F.date_format(_col(ts), "yyyyMMdd")


def month_text(ts: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp's calendar month."""
    return F.date_format(_col(ts), "yyyy-MM")


def _like_escape(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_any(c: str | Column, patterns: Sequence[str]) -> Column:
    """True when the text contains any of ``patterns``, ignoring case.

    NULL text gives NULL; callers decide what a NULL name means.
    """
    column = _col(c)
    out = None
    for p in patterns:
        cond = column.ilike(f"%{_like_escape(p)}%")
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def first_pattern(c: str | Column, patterns: Sequence[str]) -> Column:
    """The first of ``patterns``, in order, that the text contains (ignoring case), else NULL."""
    column = _col(c)
    out = None
    for p in patterns:
        cond = column.ilike(f"%{_like_escape(p)}%")
        out = F.when(cond, F.lit(p)) if out is None else out.when(cond, F.lit(p))
    return out if out is not None else F.lit(None).cast("string")
