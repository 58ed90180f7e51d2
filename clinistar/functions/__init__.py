"""Column expressions shared by the extractors, loads and reports."""

from clinistar.functions.json import (
    NULL_TOKENS, as_array, boolean, date, json_kind, node, null_tokens, number, present,
    string_only, text, timestamp,
)
from clinistar.functions.time import month_label, seconds_between, years_since
from clinistar.functions.ids import event_id, strip_reference
from clinistar.functions.geo import point_wkt
from clinistar.functions.numeric import percent
from clinistar.functions.masking import is_privileged, mask

__all__ = [
    "NULL_TOKENS", "as_array", "boolean", "date", "json_kind", "node", "null_tokens", "number",
    "present", "string_only", "text", "timestamp", "month_label",
    "seconds_between", "years_since", "event_id", "strip_reference",
    "point_wkt", "percent", "is_privileged", "mask",
]
