"""Parsing delivered transaction CSV files, line by line, against each file's own header.

A delivered file's first line is its header (a leading byte-order mark is dropped); every
line loses a trailing carriage return. Columns are bound by header name, so files may order
their columns freely and carry extra ones. Each remaining line is classified as

- skipped: blank, or equal to its file's header (a repeated header);
- ``missing_column``: its file's header lacks one of the 21 required columns;
- ``field_count``: quotes do not balance or the field count differs from the header's;
- ``bad_value``: a non-empty required field does not parse (``bad_column`` names the first
  such column in header order);
- valid: becomes one typed row.

Everything is built from Spark's own string and regex functions: a line is split with one
regular expression (quoted fields may hold commas and doubled quotes), fields are unquoted
with ``transform``, and values are checked with patterns and ``try_cast``. No Python runs
per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope import schema as S

# One CSV field: text without commas, and quoted text that may hold them. A doubled quote in a
# quoted field closes one run and opens the next. Possessive quantifiers keep matching linear.
FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+")*+'
# A field that quotes enclose as a whole.
ENCLOSED_PATTERN = r'^"(?:[^"]++|"")*+"$'
# A whole line, written with a leading comma so that every field follows one.
LINE_PATTERN = f"^(?:,(?:{FIELD_PATTERN}))+$"

BOM = "﻿"

INTEGER_COLUMNS = {"transaction_id": "bigint", "card_number": "bigint", "distance_from_home": "int", "transaction_hour": "int"}
FLAG_COLUMNS = ["card_present", "high_risk_merchant", "weekend_transaction", "is_fraud"]
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(
        (line_no == 1) & no_cr.startswith(BOM), F.substring(no_cr, 2, 1 << 30)
    ).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """The line's fields as an array of raw (still quoted) texts."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD_PATTERN})"), F.lit(1))


def well_formed(text: Column) -> Column:
    """True when the whole line splits into fields with balanced quotes."""
    return F.concat(F.lit(","), text).rlike(LINE_PATTERN)


def unquote(fields: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one; empty fields become null."""
    return F.transform(
        fields,
        lambda x: F.nullif(
            F.when(
                x.rlike(ENCLOSED_PATTERN),
                F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
            ).otherwise(x),
            F.lit(""),
        ),
    )


def _parses(name: str, v: Column) -> Column:
    if name in INTEGER_COLUMNS:
        return v.rlike(INTEGER_PATTERN) & v.try_cast(INTEGER_COLUMNS[name]).isNotNull()
    if name == "amount":
        return v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull()
    if name == "timestamp":
        return v.rlike(TIMESTAMP_PATTERN) & v.try_cast("timestamp_ntz").isNotNull()
    if name in FLAG_COLUMNS:
        return F.lower(v).isin("true", "false")
    return F.lit(True)


def _typed(name: str, dtype, v: Column) -> Column:
    if name in FLAG_COLUMNS:
        return (F.lower(v) == "true").alias(name)
    if name == "timestamp":
        return v.try_cast("timestamp_ntz").alias(name)
    if name in INTEGER_COLUMNS or name == "amount":
        return v.try_cast(dtype).alias(name)
    return v.alias(name)


def _stage(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Project ``cols`` and compute each exactly once per row.

    The one-element ``inline`` is a Generate node: later filters are not pushed below it
    and later projections are not merged into it, so an expensive column (a split line)
    is never re-evaluated inside every expression that reads it.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.array(F.struct(*exprs))))


def parse_header(df: DataFrame, header: str = "header") -> DataFrame:
    """Add the cleaned header text and its field names, parsed once per file."""
    text = clean_line(F.col(header), F.lit(1))
    return df.withColumns(
        {"_header_text": text, "_header": unquote(split_fields(text))}
    ).drop(header)


def classify(lines: DataFrame) -> DataFrame:
    """Classify every line of ``(file_name, line_no, line, _header_text, _header)``.

    Adds ``reason`` (null for valid lines, 'skip' for blank and repeated-header lines),
    ``bad_column`` and one ``v_<column>`` text value per required column. The work is
    staged so each line is split once and each value checked once.
    """
    text = clean_line(F.col("line"), F.col("line_no"))
    cleaned = lines.select("file_name", "line_no", "line", "_header_text", "_header", text.alias("_text"))
    split = _stage(
        cleaned,
        "file_name",
        "line_no",
        "line",
        "_header_text",
        "_header",
        "_text",
        unquote(split_fields(F.col("_text"))).alias("_fields"),
        well_formed(F.col("_text")).alias("_well_formed"),
    )
    positions = {c: F.array_position(F.col("_header"), F.lit(c)).cast("int") for c in S.FEED_COLUMNS}
    bound = split.select(
        "file_name",
        "line_no",
        "line",
        ((F.col("_text") == "") | (F.col("_text") == F.col("_header_text"))).alias("_skip"),
        F.size("_fields").alias("_n_fields"),
        F.size("_header").alias("_n_header"),
        "_well_formed",
        *[p.alias(f"p_{c}") for c, p in positions.items()],
        *[F.when(p > 0, F.try_element_at(F.col("_fields"), p)).alias(f"v_{c}") for c, p in positions.items()],
    )
    checked = bound.select(
        "*",
        *[
            (F.col(f"v_{c}").isNotNull() & ~_parses(c, F.col(f"v_{c}"))).alias(f"b_{c}")
            for c in S.FEED_COLUMNS
        ],
    )
    has_all = F.lit(True)
    for c in S.FEED_COLUMNS:
        has_all = has_all & (F.col(f"p_{c}") > 0)
    failing = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"b_{c}"), F.struct(F.col(f"p_{c}").alias("p"), F.lit(c).alias("c")))
                for c in S.FEED_COLUMNS
            ]
        )
    )
    judged = checked.select(
        "*", has_all.alias("_has_all"), F.array_min(failing)["c"].alias("_first_bad")
    )
    reason = (
        F.when(F.col("_skip"), F.lit("skip"))
        .when(~F.col("_has_all"), F.lit("missing_column"))
        .when(~F.col("_well_formed") | (F.col("_n_fields") != F.col("_n_header")), F.lit("field_count"))
        .when(F.col("_first_bad").isNotNull(), F.lit("bad_value"))
    )
    return _stage(
        judged,
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        "_first_bad",
        *[f"v_{c}" for c in S.FEED_COLUMNS],
    ).select(
        "file_name",
        "line_no",
        "line",
        "reason",
        F.when(F.col("reason") == "bad_value", F.col("_first_bad")).alias("bad_column"),
        *[f"v_{c}" for c in S.FEED_COLUMNS],
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no and the 21 columns by header name."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        *[_typed(c, t, F.col(f"v_{c}")) for c, t in S.FEED_FIELDS],
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: every line that is not blank, not a header and not valid, with the reason."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
        "file_name", "line_no", "line", "reason", "bad_column"
    )


def attach_headers(lines: DataFrame) -> DataFrame:
    """Give every data line of a ``(file_name, line_no, line)`` table its file's header.

    The header table has one small row per file. It is joined on the file name, and
    adaptive execution broadcasts it when its measured size is small and falls back to a
    shuffle join otherwise. Files without a first line yield nothing.
    """
    headers = parse_header(
        lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    )
    return lines.where(F.col("line_no") > 1).join(headers, "file_name")


def split_files(files: DataFrame) -> DataFrame:
    """``(file_name, text)`` of whole delivered files to lines with their parsed header.

    Used for files arriving whole: the header is the file's own first line, so no join is
    needed. A line feed ends each line; a final line feed adds no line.
    """
    lines = F.split(F.regexp_replace(F.col("text"), "\n$", ""), "\n")
    with_lines = files.select("file_name", lines.alias("_lines"))
    with_header = parse_header(with_lines.withColumn("header", F.element_at("_lines", 1)))
    return (
        with_header.select(
            "file_name", "_header_text", "_header", F.posexplode("_lines").alias("_pos", "line")
        )
        .where(F.col("_pos") > 0)
        .select(
            "file_name",
            (F.col("_pos") + 1).cast("int").alias("line_no"),
            "line",
            "_header_text",
            "_header",
        )
    )


def ingest(lines: DataFrame) -> DataFrame:
    """Valid typed rows of a ``(file_name, line_no, line)`` feed table."""
    return valid_rows(classify(attach_headers(lines)))


def rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines of a ``(file_name, line_no, line)`` feed table, with reasons."""
    return rejected_lines(classify(attach_headers(lines)))
