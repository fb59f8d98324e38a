"""Validate CSV export lines and parse them into typed columns.

Each line is split on every comma, and spaces, carriage returns and double quotes are trimmed from
both ends of each field. This is deliberately stricter than Spark's CSV reader, which accepts 'NaN',
'Infinity' and '1d' as numbers and lets an unmatched quote consume the remaining fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from riskframe.functions import sqltext
from riskframe.functions.lookups import text_at
from riskframe.schema import FEATURES, LABEL

TRIM_CHARS = ' \r"'
BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers reject long malformed lines without backtracking.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")

PARSE_STATUSES = (
    *("header", "foreign_header"),
    *("blank", "field_count", "bad_number", "bad_label", "incomplete", "ok"),
)
IRREGULAR_FILES_SCHEMA = "file_name string, field_order array<bigint>"

# Column types, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")
INT_RANK, BIGINT_RANK, DOUBLE_RANK, STRING_RANK = range(len(INFERRED_TYPES))


@dataclass(frozen=True)
class ExportLayout:
    """The declared schema of an export: numeric features and one 0/1 label.

    ``headers`` are the source field names; ``columns`` are the corresponding parsed column names.
    """

    headers: tuple[str, ...]
    columns: tuple[str, ...]
    label: str

    def __post_init__(self) -> None:
        if len(self.headers) != len(self.columns) or self.label not in self.columns:
            raise ValueError(
                f"expected a column per header, with {self.label!r} among them"
            )

    @classmethod
    def from_headers(cls, headers: Sequence[str], label_header: str) -> ExportLayout:
        """Build the layout of a labelled export, with normalised, unique feature names."""
        if list(headers).count(label_header) != 1:
            raise ValueError(
                f"expected one column named {label_header!r} among {list(headers)}"
            )
        normalised_names = (
            re.sub("[^a-z0-9]+", "_", header.lower()) for header in headers
        )
        columns = (
            LABEL if header == label_header else f"x{i}_{name}"
            for i, (header, name) in enumerate(zip(headers, normalised_names))
        )
        return cls(tuple(headers), tuple(columns), LABEL)

    @property
    def features(self) -> tuple[str, ...]:
        """All columns except the label, in file order."""
        return tuple(column for column in self.columns if column != self.label)

    @property
    def schema(self) -> str:
        """The typed columns as a DDL schema string."""
        return ", ".join(
            f"{sqltext.name(name)} {self.type_of(name)}" for name in self.columns
        )

    def type_of(self, column: str) -> str:
        """Return the Spark type of a column."""
        return "int" if column == self.label else "double"


PAYMENT_EXPORT = ExportLayout(
    headers=("Time", *(f"V{number}" for number in range(1, 29)), "Amount", "Class"),
    columns=(*FEATURES, LABEL),
    label=LABEL,
)


def find_irregular_files(
    lines: DataFrame, layout: ExportLayout = PAYMENT_EXPORT
) -> DataFrame:
    """Return the files whose first line does not match the expected header.

    If the columns are only reordered, ``field_order`` holds the 1-based source position of each
    layout column. It is null if the file has different columns or no header.
    """
    actual = col("names")
    expected = array(*map(lit, layout.headers))
    positions = transform(expected, lambda header: array_position(actual, header))
    is_permutation = array_sort(positions) == sequence(
        lit(1), size(actual).cast("bigint")
    )
    return (
        lines.filter("line_no = 1")
        .select("file_name", parse_header_names(col("line_text")).alias("names"))
        .filter(actual != expected)
        .select("file_name", when(is_permutation, positions).alias("field_order"))
    )


def parse_by_header(
    lines: DataFrame, irregular_files: DataFrame, layout: ExportLayout
) -> DataFrame:
    """Apply ``parse_lines``, handling the header mismatches from ``find_irregular_files``.

    Reordered fields are mapped by name. Other irregular files are left unparsed, and all their
    lines, including the first, get the status 'foreign_header'. ``line_text`` is preserved.
    """
    fields = split("line_text", ",")
    order = col("field_order")
    reordered = concat_ws(
        ",", transform(order, lambda pos: get("fields", pos.cast("int") - 1))
    )
    reordered_or_null = when(size("fields") == len(layout.columns), reordered)
    aligned = (
        lines.join(
            irregular_files.withColumn("is_foreign", order.isNull()),
            "file_name",
            "left",
        )
        .withColumns(
            {"own_text": col("line_text"), "fields": when(order.isNotNull(), fields)}
        )
        .withColumn("line_text", coalesce(reordered_or_null, "own_text"))
    )
    parsed = parse_lines(aligned, layout, is_foreign=col("is_foreign"))
    restored = parsed.withColumn("line_text", col("own_text"))
    return restored.drop("field_order", "is_foreign", "own_text", "fields")


def parse_lines(
    lines: DataFrame,
    layout: ExportLayout = PAYMENT_EXPORT,
    is_foreign: Column | bool = False,
) -> DataFrame:
    """Add the parse status (``verdict``) and typed columns, null unless the line is well-formed.

    Fields are read in layout order, and line 1 is treated as the 'header'. Other lines get the
    first matching status: 'blank', 'field_count', 'bad_number', 'bad_label', 'incomplete'
    (well-formed, with an empty field) or 'ok'.
    """
    text = col("line_text")
    # Once a line matches the pattern, padding can only be at the ends of fields.
    unpadded = text
    for character in TRIM_CHARS:
        unpadded = replace(unpadded, lit(character))
    is_well_formed = text.rlike(_line_pattern(layout, label="[01]?+"))
    has_numeric_features = is_well_formed | text.rlike(
        _line_pattern(layout, label="[^,]*+")
    )
    numbers = when(has_numeric_features, split(unpadded, ",").try_cast("array<double>"))
    parsed = lines.withColumns({"well_formed": is_well_formed, "numbers": numbers})

    cast_exprs = [
        f"if(verdict IN ('ok', 'incomplete'), {layout.type_of(name)}(numbers[{position}]), NULL)"
        f" AS {sqltext.name(name)}"
        for position, name in enumerate(layout.columns)
    ]
    with_status = parsed.withColumn("verdict", _parse_status(layout, lit(is_foreign)))
    return with_status.selectExpr(*lines.columns, "verdict", *cast_exprs)


def count_parse_statuses(
    lines: DataFrame, layout: ExportLayout = PAYMENT_EXPORT
) -> DataFrame:
    """Return the count, first line number and share of data lines per file and parse status."""
    counts = (
        parse_lines(lines.filter(col("line_no") > 1), layout)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
    lines_in_file = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", col("n_lines") / lines_in_file)


def infer_schemas(
    lines: DataFrame, n_columns: int = len(PAYMENT_EXPORT.columns)
) -> DataFrame:
    """Return the name and narrowest compatible type of each column in each file.

    Lines with the wrong field count are skipped. ``n_text`` counts non-numeric values, any of
    which would widen the column to string and break a detector.
    """
    valid_fields = when(size("pieces") == n_columns, col("pieces"))
    values = (
        lines.filter("line_no > 1")
        .withColumn("pieces", split("line_text", ","))
        .select("file_name", posexplode(valid_fields).alias("at", "piece"))
        .withColumn("field", btrim("piece", lit(TRIM_CHARS)))
        .select("file_name", "at", _type_rank(col("field")).alias("rank"))
    )
    headers = lines.filter("line_no = 1").select(
        "file_name",
        posexplode(parse_header_names(col("line_text"))).alias("at", "name"),
    )
    # Aggregate values separately from headers: a string aggregate would force Spark to sort them.
    type_stats = values.groupBy("file_name", "at").agg(
        F.max("rank").alias("widest"),
        count("rank").alias("n_values"),
        count_if(col("rank") == STRING_RANK).alias("n_text"),
    )
    return (
        headers.groupBy("file_name", "at")
        .agg(F.min("name").alias("column_name"))
        .join(type_stats, ["file_name", "at"], "left")
        .fillna({"widest": STRING_RANK, "n_values": 0, "n_text": 0})
        .select(
            "file_name",
            (col("at") + 1).alias("column_no"),
            "column_name",
            text_at(INFERRED_TYPES, "widest").alias("inferred_type"),
            "n_values",
            "n_text",
        )
    )


def parse_header_names(line: Column) -> Column:
    """Split a header line into column names, trimming padding and any byte-order mark."""
    trim_chars = lit(TRIM_CHARS + BYTE_ORDER_MARK)
    return transform(split(line, ","), lambda field: btrim(field, trim_chars))


def _type_rank(field: Column) -> Column:
    """Return the INFERRED_TYPES index of a field's narrowest type, or null if it is empty."""
    integer_rank = (
        when(field.try_cast("int").isNotNull(), INT_RANK)
        .when(field.try_cast("bigint").isNotNull(), BIGINT_RANK)
        .otherwise(DOUBLE_RANK)
    )
    return (
        when(~field.contains(".") & _matches(field, INTEGER_PATTERN), integer_rank)
        .when(
            _matches(field, NUMBER_PATTERN) | field.isin(*SPECIAL_DOUBLES), DOUBLE_RANK
        )
        .when(field != "", STRING_RANK)
    )


def _parse_status(layout: ExportLayout, is_foreign: Column) -> Column:
    text = col("line_text")
    numbers = col("numbers")
    label_idx = layout.columns.index(layout.label)
    n_columns = len(layout.columns)
    features = concat(
        F.slice(numbers, 1, label_idx), F.slice(numbers, label_idx + 2, n_columns)
    )
    # True if a feature is infinite, otherwise null if one is null, otherwise false.
    has_overflow = arrays_overlap(
        features, expr("array(double('inf'), double('-inf'))")
    )
    return (
        when(is_foreign, "foreign_header")
        .when(col("line_no") == 1, "header")
        .when(numbers.isNull(), _parse_failure_reason(text, n_columns))
        .when(has_overflow, "bad_number")
        .when(~col("well_formed"), "bad_label")
        .when(has_overflow.isNull() | numbers[label_idx].isNull(), "incomplete")
        .otherwise("ok")
    )


def _parse_failure_reason(text: Column, n_columns: int) -> Column:
    return (
        when(btrim(text, lit(TRIM_CHARS)) == "", "blank")
        .when(size(split(text, ",")) != n_columns, "field_count")
        .otherwise("bad_number")
    )


def _line_pattern(layout: ExportLayout, label: str) -> str:
    patterns = (
        label if name == layout.label else f"(?:{NUMBER_PATTERN})?+"
        for name in layout.columns
    )
    return (
        r"\A"
        + ",".join(f"[{TRIM_CHARS}]*+{field}[{TRIM_CHARS}]*+" for field in patterns)
        + r"\z"
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
