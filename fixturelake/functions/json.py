"""JSON handling on Spark's VARIANT type.

Payloads are parsed once into a variant and read by path with
``try_variant_get``, which yields NULL for a missing path, a JSON null or a
value that does not convert.  Canonical text comes from ``to_json`` of a
variant, which writes no white space and leaves non-ASCII characters unescaped.

A variant keeps the value of a number but not its text: ``1.50`` would come back
as ``1.5``.  Where the text matters, such numbers are parsed as strings behind a
mark of two control characters, and ``canonical`` writes them as they were.
Casts skip the mark, so these numbers can still be read by path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to the next number that a variant would rewrite, past strings and plain integers; then that number.
_REWRITTEN = (r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)'
              r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?=\s*+(?:[,\]}]|\z))')
_MARK = r"\u001f\u001f"
_MARKED = r'"\\u001[fF]\\u001[fF]([0-9eE.+\-]+)"'
# Variants sort keys by UTF-16 units, which puts characters beyond U+FFFF before U+E000 to U+FFFF.
_BEYOND = r"[\x{10000}-\x{10FFFF}]"


def parse(col: Column | str) -> Column:
    """Text to variant; NULL for empty or malformed text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def _with_marks(text: Column) -> Column:
    return F.regexp_replace(text, _REWRITTEN, '$1"' + _MARK.replace("\\", "\\\\") + '$2"')


def parse_exact(col: Column | str) -> Column:
    """``parse`` for text whose numbers ``canonical`` must write as they stand."""
    return F.try_parse_json(_with_marks(F.col(col) if isinstance(col, str) else col))


def parse_document(col: Column | str) -> Column:
    """``parse_exact`` for text that holds one JSON value; NULL for anything else, also for text after that value.

    The parser stops at the end of the first value, so the text is read as the
    first of two elements, and the second must be where it was put.
    """
    c = F.col(col) if isinstance(col, str) else col
    both = parse_exact(F.concat(F.lit("["), c, F.lit(',"end of text"]')))
    alone = (get(both, "$[1]", "string") == "end of text") & get_variant(both, "$[2]").isNull()
    return F.when(alone, get_variant(both, "$[0]"))


def number(v: Column) -> Column:
    """A JSON number as a double; NULL for text, even if it reads as a number, and for anything else."""
    return _without_marks(F.to_json(v)).try_cast("double")


def whole_number(v: Column, path: str, type_: str) -> Column:
    """Value at a path as an integer type, also where it is written as ``12.0`` or ``1e3``."""
    return F.coalesce(get(v, path, type_), number(get_variant(v, path)).try_cast(type_))


def get(v: Column, path: str, type_: str) -> Column:
    """Value at a ``$.a.b`` path cast to a SQL type, NULL when absent."""
    return F.try_variant_get(v, path, type_)


def get_variant(v: Column, path: str) -> Column:
    """Value at a path as a variant: SQL NULL only when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def get_array(v: Column, path: str) -> Column:
    """The array at a path as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def _without_marks(text: Column) -> Column:
    return F.regexp_replace(text, _MARKED, "$1")


def canonical(v: Column) -> Column:
    """Canonical JSON text of a variant: keys sorted by code point, no white space, numbers of ``parse_exact`` as written."""
    text = F.to_json(v)
    # U+FFFF before each character beyond it makes both orders agree
    lifted = F.to_json(F.try_parse_json(F.regexp_replace(text, f"({_BEYOND})", "\uffff$1")))
    by_code_point = F.regexp_replace(lifted, f"\uffff({_BEYOND})", "$1")
    return _without_marks(F.when(text.rlike(_BEYOND), by_code_point).otherwise(text))


def without_volatile(v: Column, top_level: tuple[str, ...], nested: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Variant object with provider-rewritten fields removed.

    ``top_level`` names keys dropped from the object itself; ``nested`` maps
    a key whose value, when it is an object, loses the listed keys.  A value
    that is not an object is returned unchanged.
    """
    nested = nested or {}
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _x: ~k.isin(*top_level)) if top_level else as_map
    if nested:
        def strip(k, x):
            out = x
            for key, drop in nested.items():
                inner = F.try_variant_get(x, "$", "map<string,variant>")
                stripped = F.to_variant_object(F.map_filter(inner, lambda k2, _y: ~k2.isin(*drop)))
                out = F.when((k == F.lit(key)) & inner.isNotNull(), stripped).otherwise(out)
            return out
        kept = F.transform_values(kept, strip)
    return F.when(as_map.isNull(), v).otherwise(F.to_variant_object(kept))
