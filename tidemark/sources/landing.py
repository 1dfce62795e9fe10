"""Dropped CSV files, held as raw lines, parsed into typed rows and rejects.

Input rows are ``(file_name, line_no, line)``: one row per physical line, line 1 of
each file being the header.  Files are named ``<kind>_NNNN.csv``; the kind picks the
table (see :data:`tidemark.spec.BY_CSV_KIND`) and so the column order and types.

Parsing is done with built-in expressions, so it stays inside whole-stage code
generation: a regular expression splits a line into fields (a double-quoted field may
hold commas and doubled quotes), quotes are removed, and each field is checked and
converted with ``try_`` functions.  A line is rejected for the first rule it breaks:

1. ``field_count`` — not as many fields as the file's header;
2. ``bad_value`` — a non-empty field does not parse as its column's type
   (integer, decimal written with ``.``, stamp ``yyyy-MM-dd HH:mm:ss.SSS``);
3. ``missing_value`` — a column that may not be NULL is empty.

A trailing carriage return is dropped, an empty line is skipped, an empty field is
NULL and text is kept as written.  Range rules are not applied here.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import ALL_TABLES, TableSpec

#: One field after its comma: a quoted field that ends at a comma or the end, else anything up to a comma.
#: The possessive parts keep the matcher's stack flat however long a field is.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
#: A field that is entirely one quoted string.
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'
#: File name → kind.
KIND_PATTERN = r"^(.+)_[0-9]+\.csv\z"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: Stamp layout yyyy-MM-dd HH:mm:ss.SSS.
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

REASONS = ("field_count", "bad_value", "missing_value")


def split_fields(text: Column) -> Column:
    """A CSV line → array of field values: quotes removed, ``""`` → ``"``, empty → NULL."""
    # With a comma before the line every field has one, an empty first field too.
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(tok: Column) -> Column:
        inner = F.regexp_replace(F.substring(tok, 2, F.length(tok) - 2), '""', '"')
        value = F.when(tok.rlike(QUOTED_PATTERN), inner).otherwise(tok)
        return F.when(value != "", value)

    return F.transform(tokens, unquote)


def parse_value(raw: Column, dtype: T.DataType) -> Column:
    """Field text → typed value, NULL when it does not parse (never an error)."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast(dtype))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        stamp = F.try_make_timestamp_ntz(
            F.substring(raw, 1, 4).cast("int"),
            F.substring(raw, 6, 2).cast("int"),
            F.substring(raw, 9, 2).cast("int"),
            F.substring(raw, 12, 2).cast("int"),
            F.substring(raw, 15, 2).cast("int"),
            F.substring(raw, 18, 6).cast("decimal(8,6)"),
        )
        return F.when(raw.rlike(STAMP_PATTERN), stamp.cast(dtype))
    if isinstance(dtype, T.StringType):
        return raw
    return raw.try_cast(dtype)


def file_kind(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, KIND_PATTERN, 1)


def judged_lines(lines: DataFrame, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """Every line with its fields and the first rule it breaks: parsed once, for all that follows.

    Columns: ``file_name``, ``line_no``, ``line``, ``kind``, ``fields``, ``counts`` (false for
    headers and empty lines) and ``reason`` (NULL if the line loads).  The header's field
    count comes from line 1 of the same file: one small row per file, joined on its name.
    Files of an unknown kind have no column list, so their lines are ``unknown_kind``.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    split = lines.select("file_name", "line_no", "line", file_kind().alias("kind"), split_fields(text).alias("fields"), (text != "").alias("filled"))
    headers = split.where("line_no = 1 and filled").select("file_name", F.size("fields").alias("header_fields"))
    wrong_count = F.coalesce(F.size("fields") != F.col("header_fields"), F.lit(True))
    bad_value = missing = F.lit(False)
    for spec in specs:
        mine = F.col("kind") == spec.csv_kind
        raw = [F.get("fields", F.lit(i)) for i in range(len(spec.columns))]
        unparsed = [r.isNotNull() & parse_value(r, f.dataType).isNull() for r, f in zip(raw, spec.schema.fields)]
        empty = [r.isNull() for r, name in zip(raw, spec.columns) if name in spec.not_null]
        bad_value = bad_value | (mine & reduce(or_, unparsed))
        missing = missing | (mine & reduce(or_, empty))
    reason = (
        F.when(~F.col("kind").isin(*[s.csv_kind for s in specs]), "unknown_kind")
        .when(wrong_count, "field_count")
        .when(bad_value, "bad_value")
        .when(missing, "missing_value")
    )
    counts = F.col("filled") & (F.col("line_no") > 1)
    return split.join(headers, "file_name", "left").select(
        "file_name", "line_no", "line", "kind", "fields", counts.alias("counts"), F.when(counts, reason).alias("reason")
    )


@dataclass
class ParsedKind:
    """Typed rows of one file kind: the table's columns plus ``file_name``, ``line_no``, ``line`` and ``reason``."""

    spec: TableSpec
    rows: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull()).select(*self.spec.columns)

    @property
    def rejected(self) -> DataFrame:
        """Rejected lines with their text, so that they can be repaired."""
        return self.rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_kind(judged: DataFrame, spec: TableSpec) -> ParsedKind:
    """The judged lines of one kind as typed rows."""
    typed = [parse_value(F.get("fields", F.lit(i)), f.dataType).cast(f.dataType).alias(f.name) for i, f in enumerate(spec.schema.fields)]
    mine = judged.where(F.col("counts") & (F.col("kind") == spec.csv_kind))
    return ParsedKind(spec, mine.select("file_name", "line_no", "line", *typed, "reason"))


def parse_landing(lines: DataFrame, specs: tuple[TableSpec, ...] = ALL_TABLES) -> dict[str, ParsedKind]:
    """Every known kind's typed rows, by table name."""
    judged = judged_lines(lines, specs)
    return {spec.name: parse_kind(judged, spec) for spec in specs}


def rejects(judged: DataFrame) -> DataFrame:
    """The lines that do not load: ``file_name, line_no, line, reason``."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_summary(judged: DataFrame) -> DataFrame:
    """Per file: ``rows_loaded`` and ``rows_rejected``; a header-only file has two zeros."""
    return judged.groupBy("file_name").agg(
        F.count_if(F.col("counts") & F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )


def rejected_lines(lines: DataFrame, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """:func:`rejects` of raw lines."""
    return rejects(judged_lines(lines, specs))


def reject_report(lines: DataFrame, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """:func:`rejected_lines` without the text."""
    return rejected_lines(lines, specs).select("file_name", "line_no", "reason")


def load_summary(lines: DataFrame, specs: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """:func:`file_summary` of raw lines."""
    return file_summary(judged_lines(lines, specs))


def csv_bulk_load(spark, path: str, spec: TableSpec) -> ParsedKind:
    """Load CSV files at ``path`` (header row, table column order) with Spark's CSV reader.

    The reader splits files across tasks.  Doubled quotes are read as one quote
    (``escape='"'``), an empty field is NULL, and a line that does not fit the schema is
    kept in ``_corrupt_record`` instead of failing the job; such lines and lines with a
    NULL in a NOT NULL column are the rejects, with ``line_no`` unknown (NULL).
    """
    schema = T.StructType(list(spec.schema.fields) + [T.StructField("_corrupt_record", T.StringType(), True)])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = F.lit(False)
    for name in spec.not_null:
        missing = missing | F.col(name).isNull()
    reason = F.when(F.col("_corrupt_record").isNotNull(), "bad_value").when(missing, "missing_value")
    rows = df.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_corrupt_record").alias("line"),
        *spec.columns,
        reason.alias("reason"),
    )
    return ParsedKind(spec, rows)
