"""Identifiers of resources and references between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinistar.functions.json import text


def strip_reference(c: Column) -> Column:
    """Drop one leading 'urn:uuid:' or 'Patient/' from a reference."""
    return F.regexp_replace(c, r"^(urn:uuid:|Patient/)", "")


def event_id(entry, resource_path: str = "$.resource.id",
             full_url_path: str = "$.fullUrl") -> Column:
    """A resource's id, else its entry's fullUrl without 'urn:uuid:'.

    Deterministic, so a dimension and its fact built from the same entries
    always agree and repeated loads match the rows they loaded before.
    """
    return F.coalesce(text(entry, resource_path),
                      F.regexp_replace(text(entry, full_url_path), r"^urn:uuid:", ""))
