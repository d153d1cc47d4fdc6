"""Readers and validators for trending-video observations.

Two inputs carry the same kind of data:

* a typed table with one row per capture of a video on a country's list, whose
  date and view count are still text (``trending_videos``);
* raw export files, either as text files or as a table of their lines
  (``file_name``, ``line_no``, ``line``).

Both are turned into typed observations with plain column expressions, so
Catalyst keeps the work in the scan stage and prunes every unused column.
Rows that cannot be read are never dropped silently: each validator has a
matching quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.text import parse_count, parse_list_date, strip_ws

# Column names of an export file, in field order (the header line of every file).
EXPORT_COLUMNS = [
    "video_id", "trending_date", "title", "channel_title", "category_id", "category",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description", "country",
]
RECORD_FIELDS = len(EXPORT_COLUMNS)

CLEAN_COLUMNS = ["video_id", "trending_date", "category", "views", "country", "collected_at"]

# The last field of a line with its quotes, if it has any.
_LAST_FIELD = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)$'


# --------------------------------------------------------------------------------------
# Typed table
# --------------------------------------------------------------------------------------

def _typed_fields(raw: DataFrame) -> DataFrame:
    return raw.select(
        "*",
        parse_list_date("trending_date").alias("_date"),
        parse_count("views").alias("_views"),
    )


def clean_trending(raw: DataFrame) -> DataFrame:
    """Valid observations of a ``trending_videos``-shaped table, repeats kept.

    A row is valid when its trimmed list date is a real ``yy.dd.mm`` date and its
    trimmed view count is all digits and fits a long.  Ids and country codes are
    trimmed of white space; category and capture time are kept as stored.
    """
    typed = _typed_fields(raw)
    return typed.where(F.col("_date").isNotNull() & F.col("_views").isNotNull()).select(
        strip_ws("video_id").alias("video_id"),
        F.col("_date").alias("trending_date"),
        F.col("category"),
        F.col("_views").alias("views"),
        strip_ws("country").alias("country"),
        F.col("collected_at"),
    )


def trending_rejects(raw: DataFrame) -> DataFrame:
    """Rows that :func:`clean_trending` leaves out, as stored, with the first failing check."""
    typed = _typed_fields(raw)
    reason = (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_views").isNull(), F.lit("bad_views"))
    )
    return typed.select(
        "video_id", "country", "collected_at", "trending_date", "views", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------------------
# Export lines
# --------------------------------------------------------------------------------------

def split_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse export lines into field arrays and mark headers and empty lines.

    Adds ``_fields`` (array of the first 18 fields' text, '' for an empty field, absent
    past the end of the record), ``_last`` (the last field's text), ``_n`` (number of all
    fields, however many) and ``_kind`` — ``'empty'``, ``'header'`` or ``'record'``.  Other input columns pass through.

    Each line is parsed once: the CSV struct, the cell array and the field
    array are separate projections over named columns, which Catalyst keeps
    apart instead of copying the parser into every field reference.
    """
    keep = lines.columns
    line = F.col(line_col)
    schema = ", ".join(f"f{i} string" for i in range(RECORD_FIELDS))
    # ``inline`` expands the parsed struct into plain columns through a generator, so no
    # struct-field extraction exists for the optimizer to turn into one parse per field.
    parsed = lines.select(
        *keep,
        F.inline(F.array(F.from_csv(
            F.coalesce(line, F.lit("")), schema, {"escape": '"', "mode": "PERMISSIVE"}
        ))),
    )
    cells = parsed.select(*keep, F.array(*[F.col(f"f{i}") for i in range(RECORD_FIELDS)]).alias("_cells"))
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    count = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    fields = cells.select(
        *keep,
        F.when(line != "", F.transform(F.slice("_cells", F.lit(1), F.least(count, F.lit(RECORD_FIELDS))), lambda v: F.coalesce(v, F.lit("")))).alias("_fields"),
        F.when(line != "", count).alias("_n"),
        F.regexp_extract(line, _LAST_FIELD, 1).alias("_tail"),
    )
    kind = (
        F.when(line == "", F.lit("empty"))
        .when(F.get(F.col("_fields"), 0) == EXPORT_COLUMNS[0], F.lit("header"))
        .otherwise(F.lit("record"))
    )
    tail = F.col("_tail")
    last = F.when(tail.startswith('"'), F.replace(tail.substr(F.lit(2), F.length(tail) - 2), F.lit('""'), F.lit('"'))).otherwise(tail)
    return fields.select(*keep, "_fields", last.alias("_last"), "_n", kind.alias("_kind"))


def _field(name: str) -> Column:
    return F.get(F.col("_fields"), EXPORT_COLUMNS.index(name))


def typed_export_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every non-header, non-empty export line with its typed fields and a reject reason.

    ``reason`` is null for accepted records; otherwise the first failing check of
    ``short_record``, ``empty_video_id``, ``bad_date``, ``bad_views``.
    Columns added: ``video_id``, ``trending_date``, ``category``, ``views``,
    ``views_text`` (trimmed view text), ``country``, ``raw_video_id``,
    ``raw_category``, ``raw_country`` (fields as stored) and ``reason``; the
    typed fields are null for short records.
    """
    passthrough = [c for c in lines.columns if c != line_col]
    split = split_export_lines(lines, line_col).where(F.col("_kind") == "record")
    short = F.col("_n") < RECORD_FIELDS
    typed = split.select(
        *passthrough,
        short.alias("_short"),
        F.when(~short, _field("video_id")).alias("raw_video_id"),
        F.when(~short, _field("category")).alias("raw_category"),
        F.when(~short, F.col("_last")).alias("raw_country"),
        F.when(~short, strip_ws(_field("views"))).alias("views_text"),
        F.when(~short, parse_list_date(_field("trending_date"))).alias("trending_date"),
        F.when(~short, parse_count(_field("views"))).alias("views"),
    )
    reason = (
        F.when(F.col("_short"), F.lit("short_record"))
        .when(strip_ws("raw_video_id") == "", F.lit("empty_video_id"))
        .when(F.col("trending_date").isNull(), F.lit("bad_date"))
        .when(F.col("views").isNull(), F.lit("bad_views"))
    )
    return typed.select(
        *passthrough,
        strip_ws("raw_video_id").alias("video_id"),
        "trending_date",
        F.nullif(F.col("raw_category"), F.lit("")).alias("category"),
        "views", "views_text",
        strip_ws("raw_country").alias("country"),
        "raw_video_id", "raw_category", "raw_country",
        reason.alias("reason"),
    )


def parse_trending_lines(lines: DataFrame) -> DataFrame:
    """Accepted records of an export-lines table, one typed row per record line."""
    recs = typed_export_records(lines)
    return recs.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "video_id", "trending_date", "category", "views", "country"
    )


def trending_line_rejects(lines: DataFrame) -> DataFrame:
    """Record lines that :func:`parse_trending_lines` rejects, with the reason."""
    recs = typed_export_records(lines)
    return recs.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def export_record_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Complete export records (at least 18 fields) with their fields exactly as stored.

    Used by the category job, which compares ids, categories and country codes
    untrimmed.  Columns: ``video_id``, ``category`` ('' for an empty field), ``country``.
    """
    split = split_export_lines(lines, line_col)
    return split.where((F.col("_kind") == "record") & (F.col("_n") >= RECORD_FIELDS)).select(
        _field("video_id").alias("video_id"),
        _field("category").alias("category"),
        F.col("_last").alias("country"),
    )


# --------------------------------------------------------------------------------------
# Files
# --------------------------------------------------------------------------------------

def read_export_lines(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Load export lines from ``path``.

    ``fmt='lines'`` reads a Parquet table of (file_name, line_no, line);
    ``fmt='text'`` reads plain export files, one record per line (``line_no`` is
    then null: plain text files carry no line numbers, and the jobs don't need them).
    ``'auto'`` picks ``lines`` for a path ending in ``.parquet``.
    """
    if fmt == "auto":
        fmt = "lines" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "lines":
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    if fmt == "text":
        return spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
        )
    raise ValueError(f"unknown export format: {fmt!r}")


def read_trending_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files into the raw ``trending_videos`` text columns the jobs use.

    Header and empty lines and records of fewer than 18 fields are left out; of longer
    ones, ``country`` is the last field.  Values stay text, so the result goes through
    :func:`clean_trending` like the typed table; such files hold no capture time.
    """
    split = split_export_lines(read_export_lines(spark, path, "text"))
    text = lambda name: F.nullif(_field(name), F.lit("")).alias(name)
    return split.where((F.col("_kind") == "record") & (F.col("_n") >= RECORD_FIELDS)).select(
        text("video_id"), text("trending_date"), text("category"), text("views"),
        F.col("_last").alias("country"), F.lit(None).cast("timestamp").alias("collected_at"),
    )
