"""Serialization and parsing for the CSV export dialect.

There is no header. Every field is double-quoted, with embedded quotes doubled and `""` for
null. Timestamps are UTC with millisecond precision, and points are WKT: `POINT (lon lat)`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from skyvigil.functions.evaluation import evaluate_once
from skyvigil.functions.wkt import point_from_wkt, point_to_wkt
from skyvigil.schemas import POINT, Table

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"

# Possessive quantifiers keep stack usage constant regardless of field length.
_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": "true",
    "timestampFormat": _TIME_FORMAT,
    "timeZone": "UTC",
}


def to_fields(df: DataFrame, table: Table) -> DataFrame:
    """Select the columns of `table` and convert points to WKT, for writing with `WRITE_OPTIONS`."""
    wkt_columns = {
        name: point_to_wkt(name)
        for name, dtype in table.types.items()
        if dtype == POINT
    }
    return df.select(*table.columns).withColumns(wkt_columns)


def read_lines(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read each record exported to `path` as one `csv_line`, without its line terminator."""
    reader = spark.read.option("recursiveFileLookup", True)
    if "string" not in table.types.values():
        return reader.text(path).toDF("csv_line")
    # Names may contain newlines, so finding record boundaries requires a quote-aware reader.
    string_schema = ", ".join(
        f"{name} string" for name in [*table.columns, "_malformed"]
    )
    reader = reader.schema(string_schema).options(
        **_DIALECT, columnNameOfCorruptRecord="_malformed"
    )
    quoted_fields = (
        f"""'"' || replace(ifnull({name}, ''), '"', '""') || '"'"""
        for name in table.columns
    )
    line_expr = (
        f"ifnull(_malformed, concat_ws(',', {', '.join(quoted_fields)})) AS csv_line"
    )
    return reader.csv(path, multiLine=True).selectExpr(line_expr)


def read_rows(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the rows exported to `path`. Malformed lines fail the job; use `parse_lines` to quarantine them."""
    parsed_df = parse_lines(read_lines(spark, table, path), table)
    validated_df = parsed_df.filter(
        "assert_true(reason IS NULL, reason || ' in ' || csv_line) IS NULL"
    )
    return validated_df.select(*table.columns)


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse each `csv_line` into the typed columns of `table`, adding a `reason` for malformed lines.

    The reason is `bad_layout` unless the line has exactly the table's fields, properly quoted.
    Otherwise it names the first invalid field, e.g. `bad_drone_id`. Spark's built-in CSV parser is
    too permissive for this: it accepts a truncated line as a shorter, valid one.
    """
    line_pattern = r"\A" + ",".join([_FIELD_PATTERN] * len(table.columns)) + r"\z"
    fields_expr = f"CASE WHEN csv_line RLIKE r'{line_pattern}' THEN regexp_extract_all(csv_line, r'{_FIELD_PATTERN}', 1) END"
    raw_fields = {name: f"_fields[{index}]" for index, name in enumerate(table.columns)}
    checks = " ".join(
        (
            f"WHEN {name} IS NULL AND {raw_field} != '' THEN 'bad_{name}'"
            if name in table.optional
            else f"WHEN {name} IS NULL THEN 'bad_{name}'"
        )
        for name, raw_field in raw_fields.items()
    )
    values = struct(
        *(
            _parse_field(raw_field, table.types[name]).alias(name)
            for name, raw_field in raw_fields.items()
        )
    )
    return (
        lines_df.withColumn("_fields", evaluate_once(expr(fields_expr)))
        .withColumn("_values", evaluate_once(values))
        .withColumns({name: col("_values")[name] for name in table.columns})
        .withColumn(
            "reason", expr(f"CASE WHEN _fields IS NULL THEN 'bad_layout' {checks} END")
        )
        .drop("_fields", "_values")
    )


def _parse_field(raw_field: str, dtype: str) -> Column:
    """Parse a field as `dtype`, returning null if it is empty or malformed."""
    if dtype == POINT:
        return point_from_wkt(raw_field)
    if dtype == "string":
        return expr(f"""nullif(replace({raw_field}, '""', '"'), '')""")
    if dtype == "timestamp":
        pattern = _TIME_PATTERN
        value = f"{raw_field} || 'Z'"
    else:
        pattern, value = _INTEGER_PATTERN, raw_field
    return expr(
        f"CASE WHEN {raw_field} RLIKE r'{pattern}' THEN try_cast({value} AS {dtype}) END"
    )
