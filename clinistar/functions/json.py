"""Typed access to JSON documents held as Spark variants.

Paths are JSON paths such as ``$.resource.code.coding[0].display``: keys are
case-sensitive, indexes zero-based, and a missing step gives NULL. Every
accessor stays inside Catalyst (``try_variant_get``), so extraction is
vectorised and code-generated, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the landing format uses for "no value": a literal
# backslash followed by n, the word null, and the empty string.
NULL_TOKENS = ("\\n", "null", "")

# Wall-clock timestamps: a date, optionally a time with fraction, optionally
# 'Z' or a numeric offset. The offset is dropped, not applied.
TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _col(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


# The plain parser refuses strings over 20 million characters, which smaller texts can't hold.
LARGE_TEXT = 16_000_000
ANY_STRING = {"maxStringLen": str(2 ** 31 - 1)}


def parsed(text) -> Column:
    """``text`` as a variant, NULL if it isn't JSON or takes over 128 MB."""
    return F.coalesce(F.try_parse_json(text),
                      F.when(F.octet_length(text) > LARGE_TEXT, F.from_json(text, "variant", ANY_STRING)))


def node(v, path: str) -> Column:
    """The JSON value at ``path`` as a variant (SQL NULL when missing)."""
    return F.try_variant_get(_col(v), path, "variant")


def json_kind(v, path: str = "$") -> Column:
    """Type name of the value at ``path``: STRING, BOOLEAN, BIGINT, ARRAY<...>."""
    return F.schema_of_variant(node(v, path))


def null_tokens(s: Column) -> Column:
    """The text with the null tokens turned into NULL."""
    return F.when(~s.isin(*NULL_TOKENS), s)


_drop_tokens = null_tokens


def text(v, path: str) -> Column:
    """The value at ``path`` as text; the null tokens become NULL.

    Strings are returned as written; other JSON values as their JSON text.
    """
    return _drop_tokens(F.try_variant_get(_col(v), path, "string"))


def string_only(v, path: str) -> Column:
    """Like :func:`text` but NULL unless the value is a JSON string."""
    n = node(v, path)
    return F.when(F.schema_of_variant(n) == "STRING",
                  _drop_tokens(F.try_variant_get(n, "$", "string")))


def boolean(v, path: str) -> Column:
    """A JSON ``true``/``false``; anything else (including "true") is NULL."""
    n = node(v, path)
    return F.when(F.schema_of_variant(n) == "BOOLEAN",
                  F.try_variant_get(n, "$", "boolean"))


def number(v, path: str) -> Column:
    """A JSON number as a double; strings and other values are NULL."""
    n = node(v, path)
    return F.when(F.schema_of_variant(n).rlike(_NUMERIC_KINDS),
                  F.try_variant_get(n, "$", "double"))


def timestamp(v, path: str) -> Column:
    """A zoneless timestamp keeping the written wall-clock time and fraction.

    'Z' or an offset is dropped without shifting the time; a bare date is
    midnight; anything else, or an impossible date, is NULL.
    """
    s = text(v, path)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def date(v, path: str) -> Column:
    """A date written exactly as YYYY-MM-DD; anything else is NULL."""
    s = text(v, path)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def as_array(v, path: str) -> Column:
    """The value as ``array<variant>``: arrays as they are, any other value
    wrapped in a one-element array, missing or JSON null as NULL."""
    n = node(v, path)
    return (F.when(n.isNull() | F.is_variant_null(n), F.lit(None))
            .otherwise(F.coalesce(F.try_variant_get(n, "$", "array<variant>"),
                                  F.array(n))))


def present(v, path: str) -> Column:
    """True when the path holds a value that is not JSON null or a null token."""
    n = node(v, path)
    s = F.try_variant_get(n, "$", "string")
    is_token = (F.schema_of_variant(n) == "STRING") & s.isin(*NULL_TOKENS)
    return n.isNotNull() & ~F.is_variant_null(n) & ~F.coalesce(is_token, F.lit(False))
