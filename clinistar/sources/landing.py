"""Landed bundle files: listing, in-place JSON queries and ingestion.

A landing listing has one row per file as a file listing gives it:
``path``, ``content`` (text), ``length`` and ``modified_at``. The same path may
be listed several times (copies, or a later landing with new content); the
current file is the row with the latest ``modified_at``.

Each file holds one bundle document or a JSON array of them. Parsing happens
once per file inside Catalyst, so a file must fit in a task's memory; files are
independent, so the work spreads over all tasks. A file too large for one parsed
value (128 MB) is parsed entry by entry.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinistar.functions.json import ANY_STRING, NULL_TOKENS, node, parsed, string_only, text

LANDED_COLUMNS = ["path", "content", "length", "modified_at"]
RAW_COLUMNS = ["stg_file_name", "stg_file_row", "stg_file_hash", "stg_ts",
               "type", "resource_type", "entry"]
REJECT_COLUMNS = ["stg_file_name", "stg_file_row", "stg_file_hash", "reason"]

# Files from this size on may be too large for one parsed value.
LARGE_FILE = 100_000_000

_BOM = "﻿"


def read_landing(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """List a landing folder recursively as a landing listing.

    ``path`` is relative to the parent of ``root`` (``landing/<date>/<id>.json``).
    Spark's file source skips empty files and names starting with '_' or '.'.
    """
    base = root.rstrip("/").rsplit("/", 1)[-1]
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(root)
            .select(F.regexp_extract("path", f"({re.escape(base)}/.*)$", 1).alias("path"),
                    F.col("content").cast("string").alias("content"),
                    F.col("length").cast("bigint").alias("length"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))


def list_files(landed: DataFrame, prefix: str = "") -> DataFrame:
    """One row per distinct path starting with ``prefix``: the latest listing
    row's path, length and modification time. Exact repeats count once."""
    latest = F.max_by(F.struct("path", "length", "modified_at"), "modified_at")
    return landed.where(F.col("path").startswith(prefix)).groupBy("path").agg(latest.alias("f")).select("f.*")


def current_files(landed: DataFrame) -> DataFrame:
    """The latest listing row per path.

    ``max_by`` aggregates with a map-side partial step, so a path listed many
    times is reduced before the shuffle instead of landing in one task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in LANDED_COLUMNS]), F.col("modified_at"))
    return landed.groupBy("path").agg(latest.alias("f")).select("f.*")


def with_hash(files: DataFrame) -> DataFrame:
    """Add ``file_hash``: lower-case hex MD5 of the content's UTF-8 bytes."""
    return files.withColumn("file_hash", F.md5(F.col("content")))


def _without_bom(content: Column) -> Column:
    return F.when(content.startswith(_BOM), F.substr(content, F.lit(2))).otherwise(content)


def _one_value(text: Column) -> Column:
    """``text`` parsed as exactly one JSON value, else NULL (truncated, empty,
    or several values).

    The parser stops after the first value, so the text is parsed inside an
    array that ends with the text's own hash: only one value gives exactly two
    elements with the hash last. Text that closes the array itself can't."""
    mark = F.md5(text)
    wrapped = F.try_variant_get(parsed(F.concat(F.lit("["), text, F.lit('\n,"'), mark, F.lit('"]'))), "$", "array<variant>")
    ends = F.try_variant_get(F.get(wrapped, 1), "$", "string") == mark
    return F.when((F.size(wrapped) == 2) & ends, F.get(wrapped, 0))


def _document(content: Column) -> Column:
    """The content parsed as one JSON value, ignoring one leading byte-order
    mark; NULL when it is not exactly one JSON value."""
    return _one_value(_without_bom(content))


def bundles_by_entry(content: Column) -> Column:
    """The content's bundles as an array of ``document`` (type and resource type only) and
    ``entries``, each entry parsed on its own; NULL when it is not exactly one JSON value.

    For files too large for one parsed value. Their bundles must be objects with arrays of
    entries, and an entry must stay below 128 MB.
    """
    text = _without_bom(content)
    bundle = "struct<type: variant, resourceType: variant, entry: array<variant>>"
    # As above: only a single value gives exactly two elements with the mark last.
    mark = F.md5(text)

    def first_of_two(before: str, after: str, kind: str, mark_of) -> Column:
        both = F.from_json(F.concat(F.lit("["), text, F.lit('\n,' + before + '{"type":"'), mark, F.lit('"}' + after + "]")),
                           f"array<{kind}>", ANY_STRING)
        found = F.try_variant_get(mark_of(F.get(both, 1))["type"], "$", "string") == mark
        return F.when((F.size(both) == 2) & found, F.get(both, 0))

    several = F.ltrim(text, F.lit(" \t\r\n")).startswith("[")
    one = first_of_two("", "", bundle, lambda b: b)
    bundles = F.when(several, first_of_two("[", "]", f"array<{bundle}>", lambda b: F.get(b, 0))).when(one.isNotNull(), F.array(one))
    return F.transform(bundles, lambda b: F.struct(
        F.to_variant_object(F.struct(b["type"].alias("type"), b["resourceType"].alias("resourceType"))).alias("document"),
        b["entry"].alias("entries")))


def _lines(content: Column) -> Column:
    """Newline-delimited content: each non-blank line parsed as one value
    (NULL for a line that is not one JSON value)."""
    lines = F.filter(F.split(_without_bom(content), r"\r?\n"), lambda x: F.trim(x) != "")
    return F.transform(lines, _one_value)


def _documents(doc: Column) -> Column:
    """A top-level array's elements, else the value as the only document."""
    return F.coalesce(F.try_variant_get(doc, "$", "array<variant>"), F.array(doc))


def parse_files(files: DataFrame, line_mode: bool = False) -> DataFrame:
    """One row per parsed file.

    By default ``doc`` is the file's one JSON value (NULL when unparsable), or ``large``
    has its bundles when it is too large for one (see :func:`bundles_by_entry`).
    In line mode (newline-delimited files) ``doc`` holds one parsed value per
    non-blank line, and a file is never unparsable as a whole.
    """
    content = F.col("content")
    if line_mode:
        return files.withColumn("doc", _lines(content))
    return files.withColumn("doc", _document(content)).withColumn(
        "large", F.when(F.col("doc").isNull() & (F.octet_length(content) > LARGE_FILE), bundles_by_entry(content)))


def split_documents(parsed: DataFrame, line_mode: bool = False) -> DataFrame:
    """One row per bundle document, in a single pass over the parsed files.

    ``doc_row`` is numbered from 1 in file order (lines in line mode, where a
    line that is not JSON gives a NULL document); an empty array gives none.
    An unparsable file gives one row with ``file_parsed`` false and NULL
    ``doc_row`` and ``document``. ``entries`` holds those of a file parsed by entry.
    """
    keep = [c for c in parsed.columns if c not in ("doc", "large", "content")]
    doc = F.col("doc")
    large = F.lit(None) if line_mode else F.col("large")
    no_entries = F.lit(None).cast("array<variant>").alias("entries")
    docs = F.transform(doc if line_mode else _documents(doc), lambda d: F.struct(d.alias("document"), no_entries))
    unparsable = F.array(F.struct(F.lit(None).cast("variant").alias("document"), no_entries))
    return (parsed.select(*keep, (doc.isNotNull() | large.isNotNull()).alias("file_parsed"),
                          F.posexplode(F.when(doc.isNotNull(), docs).otherwise(F.coalesce(large, unparsable)))
                          .alias("doc_pos", "found"))
            .select(*keep, "file_parsed",
                    F.when(F.col("file_parsed"), F.col("doc_pos") + 1).cast("int").alias("doc_row"),
                    "found.document", "found.entries"))


def bundle_root(documents: DataFrame) -> DataFrame:
    """Project a document's ``type``, ``resourceType`` and ``entry`` and decide
    whether it loads; ``reason`` names the first missing part, else NULL."""
    doc = F.col("document")
    entry = node(doc, "$.entry")
    has_entry = F.col("entries").isNotNull() | (entry.isNotNull() & ~F.is_variant_null(entry))
    b_type = string_only(doc, "$.type")
    b_rtype = string_only(doc, "$.resourceType")
    reason = (F.when(doc.isNull(), F.lit("unparsable"))
              .when(b_type.isNull(), F.lit("missing type"))
              .when(b_rtype.isNull(), F.lit("missing resourceType"))
              .when(~has_entry, F.lit("missing entry")))
    return (documents
            .withColumn("type", b_type)
            .withColumn("resource_type", b_rtype)
            .withColumn("reason", reason)
            .withColumn("entry", F.coalesce("entries", F.when(has_entry, _documents(entry)))).drop("entries"))


def scan_json(landed: DataFrame) -> DataFrame:
    """Query the current landed files in place, one row per bundle document.

    Unparsable files give one row with ``doc_row`` NULL and ``parsed`` false.
    ``entry_count`` is the size of an ``entry`` array, 1 for any other value,
    NULL when missing or JSON null.
    """
    docs = split_documents(parse_files(current_files(landed).select("path", "content")))
    d = F.col("document")
    entry = node(d, "$.entry")
    count = (F.when(F.col("entries").isNotNull(), F.size("entries")).when(entry.isNull() | F.is_variant_null(entry), F.lit(None))
             .otherwise(F.coalesce(F.size(F.try_variant_get(entry, "$", "array<variant>")), F.lit(1))))
    return docs.select("path", "doc_row", F.col("file_parsed").alias("parsed"),
                       text(d, "$.type").alias("type"),
                       text(d, "$.resourceType").alias("resource_type"),
                       count.cast("int").alias("entry_count"))


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Query the JSON files of a landing folder in place (see :func:`scan_json`)."""
    return scan_json(read_landing(spark, root))


def not_loaded(files: DataFrame, raw: DataFrame) -> DataFrame:
    """The ``files`` (path, file_hash, ...) whose (path, hash) the raw layer
    does not hold.

    The raw layer's keys are first narrowed to those of ``files``: when the
    files are few (an incremental run), adaptive execution broadcasts their
    keys into the raw scan, so the raw layer is filtered where it is read and
    never shuffled in full."""
    keys = ["path", "file_hash"]
    raw_keys = raw.select(F.col("stg_file_name").alias("path"), F.col("stg_file_hash").alias("file_hash"))
    seen = raw_keys.join(files.select(*keys), keys, "left_semi")
    return files.join(seen, keys, "left_anti")


def all_versions(landed: DataFrame) -> DataFrame:
    """Every content that a path has been landed with, superseded ones too, with its
    earliest landing as ``modified_at``."""
    return (with_hash(landed).groupBy("path", "file_hash")
            .agg(F.min("modified_at").alias("modified_at"), F.any_value("content").alias("content")))


def new_versions(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Current files whose (path, hash) is not yet in the raw layer: new names,
    or known names with changed content. Contents are hashed where they are read."""
    latest = F.max_by(F.struct("path", "file_hash", "length", "modified_at"), "modified_at")
    versions = with_hash(landed).groupBy("path").agg(latest.alias("f")).select("f.*")
    return not_loaded(versions, raw)


def new_files(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """:func:`new_versions` with their contents; no other content is moved, as the
    few new versions are found first."""
    wanted = new_versions(landed, raw).select("path", "file_hash", "modified_at")
    found = with_hash(landed).join(wanted, ["path", "file_hash", "modified_at"], "left_semi")
    return (found.groupBy("path", "file_hash", "modified_at")
            .agg(F.any_value("length").alias("length"), F.any_value("content").alias("content")))


def prepare_load(todo: DataFrame, ts_column: str = "modified_at", line_mode: bool = False) -> DataFrame:
    """Parse files to load into documents with a verdict.

    One row per unparsable file (``doc_row`` NULL, reason 'unparsable') and
    one per document (reason NULL when it loads). In line mode each line is a
    document, and a line that is not JSON is rejected as 'unparsable'.
    """
    parsed = parse_files(todo.select("path", "file_hash", F.col(ts_column).alias("stg_ts"), "content"),
                         line_mode)
    return bundle_root(split_documents(parsed, line_mode)).drop("document", "file_parsed")


def loaded_documents(prepared: DataFrame) -> DataFrame:
    """Documents that load, in raw-layer columns (``entry`` as variants)."""
    return (prepared.where(F.col("reason").isNull())
            .select(F.col("path").alias("stg_file_name"),
                    F.col("doc_row").alias("stg_file_row"),
                    F.col("file_hash").alias("stg_file_hash"),
                    "stg_ts", "type", "resource_type", "entry"))


def rejected_documents(prepared: DataFrame) -> DataFrame:
    """Rejected files and documents with their reason."""
    return (prepared.where(F.col("reason").isNotNull())
            .select(F.col("path").alias("stg_file_name"),
                    F.col("doc_row").alias("stg_file_row"),
                    F.col("file_hash").alias("stg_file_hash"),
                    "reason"))


def landed_rejects(landed: DataFrame, raw: DataFrame, line_mode: bool = False) -> DataFrame:
    """What a load of the new files must reject, with the reason."""
    return rejected_documents(prepare_load(new_files(landed, raw), line_mode=line_mode))


def to_raw_storage(docs: DataFrame) -> DataFrame:
    """Raw-layer rows as stored: each entry as its JSON text."""
    return docs.withColumn("entry", F.transform("entry", lambda e: F.to_json(e))).select(*RAW_COLUMNS)


__all__ = [
    "LANDED_COLUMNS", "RAW_COLUMNS", "REJECT_COLUMNS", "NULL_TOKENS",
    "read_landing", "list_files", "current_files", "with_hash", "parse_files",
    "split_documents", "bundle_root", "scan_json", "scan_folder", "not_loaded", "all_versions", "new_files",
    "prepare_load", "loaded_documents", "rejected_documents", "landed_rejects",
    "to_raw_storage",
]
