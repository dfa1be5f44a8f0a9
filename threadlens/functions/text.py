"""Text field extraction: timestamps, labels, numbers and values in loose JSON-like
annotation text, word counts and keyword lookups. All are native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.numeric import col_of

_ISO_SHAPE = (r"^\d{4}-\d{2}-\d{2}"
              r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")
#: The characters that Unicode calls white space, as ``\\s`` matches them under ``(?U)``.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def parse_iso_utc(c: Column | str) -> Column:
    """ISO 8601 date-time text to a UTC instant, else null.

    Accepts a calendar date with a time after ``T`` or one space, optional seconds
    and fraction (up to microseconds) and an optional ``Z`` or ``+hh:mm`` zone; no
    zone means UTC and a bare date means midnight UTC. Epoch numbers, day-first or
    named-month text and impossible dates are null.
    """
    s = strip_ws(c)
    full = F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00"))) \
            .when(F.substring(s, 17, 1) == ":", s) \
            .otherwise(F.concat(F.substring(s, 1, 16), F.lit(":00"), F.substring(s, 17, 64)))
    zoned = F.when(full.rlike(r"(Z|[+-]\d{2}:\d{2})$"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(s.rlike(_ISO_SHAPE), zoned.try_cast("timestamp"))


def first_label(text: Column | str, labels: Sequence[str]) -> Column:
    """The first of ``labels`` (in list order) occurring in ``text``, case-sensitive; else null."""
    t = col_of(text)
    expr = None
    for label in labels:
        cond = t.contains(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_with_fallback(field: Column | str, raw: Column | str, labels: Sequence[str],
                        default: str) -> Column:
    """The structured label when present (unchanged), else the first label found in
    the raw text, else ``default``."""
    return F.coalesce(col_of(field), first_label(raw, labels), F.lit(default))


def map_values(c: Column | str, mapping: dict, out_type: str) -> Column:
    """Look a value up in a small literal mapping; unmapped values give null."""
    x = col_of(c)
    expr = None
    for k, v in mapping.items():
        cond = x == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.cast(out_type)


def number_after_key(raw: Column | str, key: str) -> Column:
    """Leading digits after the double-quoted ``key`` and a colon in loose JSON text,
    as a double (``"7.5"`` gives 7; a quoted value gives nothing)."""
    pattern = r'(?U)"' + key + r'":\s*(\d+)'
    digits = F.regexp_extract(col_of(raw), pattern, 1)
    return F.nullif(digits, F.lit("")).try_cast("double")


def text_after_key(raw: Column | str, key: str) -> Column:
    """First double-quoted value after the double-quoted ``key`` and a colon, lower-cased
    and stripped; null when absent or empty."""
    pattern = r'(?U)"' + key + r'":\s*"([^"]*)"'
    value = strip_ws(F.lower(F.regexp_extract(col_of(raw), pattern, 1)))
    return F.when(col_of(raw).isNotNull(), F.nullif(value, F.lit("")))


def keyword_group(c: Column | str, rules: Sequence[tuple[str, int, str]], default_group: str,
                  default_code: int) -> tuple[Column, Column]:
    """First group, in code order, with a term contained in the value.

    ``rules`` are (term, code, group) rows; the chain checks groups by ascending code
    and, within a group, terms in the given order. Null or unmatched values get the
    default group and code.
    """
    x = col_of(c)
    ordered = sorted(enumerate(rules), key=lambda r: (r[1][1], r[0]))
    group_expr = None
    code_expr = None
    for _, (term, code, group) in ordered:
        cond = x.contains(term)
        if group_expr is None:
            group_expr, code_expr = F.when(cond, F.lit(group)), F.when(cond, F.lit(code))
        else:
            group_expr, code_expr = group_expr.when(cond, F.lit(group)), code_expr.when(cond, F.lit(code))
    if group_expr is None:
        return F.lit(default_group), F.lit(default_code)
    return (F.coalesce(group_expr, F.lit(default_group)),
            F.coalesce(code_expr, F.lit(default_code)).cast("int"))


def word_count(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters; null or blank text gives 0."""
    return F.coalesce(F.regexp_count(col_of(c), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")
