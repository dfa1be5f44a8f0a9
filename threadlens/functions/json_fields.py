"""Polymorphic JSON annotation fields (theory lists, theme lists) read as variants.

``try_parse_json`` turns text into a VARIANT (null when the text is not JSON), and
the element-wise logic runs as higher-order functions over the parsed array, so no
row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.numeric import col_of, round_even
from threadlens.functions.text import strip_ws

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def safe_size(arr: Column) -> Column:
    """Element count, 0 for a null array (``size`` of null is -1 or null by setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def json_array(c: Column | str) -> Column:
    """Elements of the JSON text when it is an array, else null."""
    return F.try_variant_get(F.try_parse_json(col_of(c)), "$", "array<variant>")


def truthy(v: Column) -> Column:
    """JSON truthiness: true, a non-zero number, a non-empty string, array or object."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(False))
            .when(kind == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
            .when(kind.rlike(_NUMERIC), F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(False)))
            .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(kind.startswith("ARRAY"), safe_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
            .otherwise(F.lit(False)))


def json_number(v: Column) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(F.schema_of_variant(v).rlike(_NUMERIC), F.try_variant_get(v, "$", "double"))


def flagged_items(c: Column | str, flag: str, score: str, inner: str | None = None) -> Column:
    """One struct per flagged item of a JSON list of objects, with its ``score`` where that is
    a JSON number. A flagged item is an object whose ``flag`` is truthy. Anything but an array
    gives no items, unless ``inner`` names an object field holding the list (or one object).

    Parsing is dear: make this a column of its own and take :func:`flagged_item_stats` of it.
    """
    parsed = F.try_parse_json(col_of(c))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    if inner is not None:
        nested = F.try_variant_get(parsed, f"$.{inner}", "variant")
        nested_items = F.coalesce(F.try_variant_get(nested, "$", "array<variant>"),
                                  F.when(F.schema_of_variant(nested).startswith("OBJECT"), F.array(nested)))
        items = F.coalesce(items, nested_items)
    found = F.transform(items, lambda e: F.when(
        truthy(F.try_variant_get(e, f"$.{flag}", "variant")),
        F.struct(json_number(F.try_variant_get(e, f"$.{score}", "variant")).alias("score"))))
    return F.filter(found, lambda e: e.isNotNull())


def flagged_item_stats(items: Column | str) -> tuple[Column, Column, Column]:
    """(count, mean score to 2 decimals, max score) of a column of :func:`flagged_items`."""
    items = col_of(items)
    scores = F.filter(items["score"], lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    mean = F.when(safe_size(scores) > 0, round_even(total / safe_size(scores), 2))
    top = F.when(safe_size(scores) > 0, F.array_max(scores))
    return safe_size(items), mean, top


def tag_texts(c: Column | str) -> Column:
    """The elements of a JSON array, strings lower-cased and stripped, others null; null for a
    non-array. Make this a column of its own and take :func:`tag_flags` of it, so that each
    text is parsed once."""
    return F.transform(json_array(c), lambda e: F.when(
        F.schema_of_variant(e) == "STRING", strip_ws(F.lower(F.try_variant_get(e, "$", "string")))))


def tag_flags(texts: Column | str, taxonomy: Sequence[tuple[str, Sequence[str]]]) -> tuple[Column, list[Column]]:
    """(element count, [0/1 flag per tag]) of a column of :func:`tag_texts`. A tag is set when
    some text contains one of its keywords. Null gives 0 everywhere."""
    texts = col_of(texts)
    flags = [F.coalesce(F.exists(texts, _matcher(tuple(keywords))), F.lit(False)).cast("int") for _, keywords in taxonomy]
    return safe_size(texts), flags


def _matcher(keywords: Sequence[str]):
    return lambda s: _contains_any(s, keywords)


def _contains_any(s: Column, keywords: Sequence[str]) -> Column:
    cond = None
    for k in keywords:
        c = s.contains(k)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)
