"""Strict CSV parsing for external sources, where every malformed record must be detected.

Spark's CSV reader repairs stray quotes, skips blank lines, and cannot split a file with multiline
fields. These functions accept only RFC 4180 records and can read even a single file in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from subtally.functions.evaluation import evaluate_once
from subtally.operators.timeline import SLICE_COLUMN, UNSLICED, Timeline
from subtally.storage.scratch import pin

BAD_FIELDS = "fields"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",\r\n]*+)'
_FILE_LINES = Timeline(keys=("file_name",), order=("line_no",))


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, header: bool = True
) -> DataFrame:
    """Read the data records of CSV files and parse them with `parse_records`."""
    records_df = read_records(spark, paths)
    return parse_records(
        records_df.filter(col("offset") > 0) if header else records_df, schema
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `file_name`, byte `offset` and `raw_record` of every record in the files. Each
    line belongs to exactly one record, and no record spans two files.

    A record continues when a line ends inside a quoted field; a stray quote in an unquoted field
    does not open one. If a multiline record is unterminated or improperly closed, its lines are not
    merged: each becomes a separate record, and the first is malformed.
    """
    lines_df, is_split = _read_lines(spark, paths)
    lines_df = _with_quote_state(lines_df)
    in_quotes = col("starts_inside")
    line = col("line")
    start_offset = when(~in_quotes, col("line_offset"))
    is_valid_end = when(
        ~col("ends_inside"),
        ~in_quotes | _prepend_open_quote(line).rlike(_record_pattern(rf"{_FIELD}\r?")),
    )
    lines_df = _FILE_LINES.latest_before(
        pin(lines_df) if is_split else lines_df, earlier_start=start_offset
    )
    is_continuation = in_quotes & coalesce(is_valid_end, "later_end", lit(False))
    record_text = array_join(
        sort_array(collect_list(struct("line_offset", line))).line, "\n"
    )
    return (
        _FILE_LINES.first_after(lines_df, later_end=is_valid_end)
        .withColumn(
            "offset",
            when(is_continuation, col("earlier_start")).otherwise(col("line_offset")),
        )
        .groupBy("file_name", "offset")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("raw_record"))
    )


def is_well_formed(record: Column, num_fields: int) -> Column:
    """Check that a record has exactly `num_fields` fields, each unquoted or properly quoted."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `raw_record` by position into the columns of `schema`, and add a `fault` column.

    `fault` is null for a valid record, `BAD_FIELDS` if it does not have one well-formed field per
    column, and otherwise the name of the first column that fails to cast. An unquoted empty field
    is null and a quoted one is an empty string.
    """
    raw = col("raw_record")
    well_formed = is_well_formed(raw, len(schema))
    fields = regexp_extract_all(concat(lit(","), raw), lit(f",({_FIELD})"))
    text_columns = (
        _unquote(get("_fields", index)).alias(c.name) for index, c in enumerate(schema)
    )
    text, value = col("_text"), col("_value")
    typed_columns = (
        _cast_strict(text[c.name], c.dataType).alias(c.name) for c in schema
    )
    cast_errors = (
        when(text[name].isNotNull() & value[name].isNull(), name)
        for name in schema.names
    )
    parse_error = coalesce(when(col("_fields").isNull(), BAD_FIELDS), *cast_errors)
    return (
        records_df.withColumn("_fields", evaluate_once(when(well_formed, fields)))
        .withColumn("_text", evaluate_once(struct(*text_columns)))
        .withColumn("_value", evaluate_once(struct(*typed_columns)))
        .select(*records_df.columns, "_value.*", parse_error.alias("fault"))
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add `line_offset` and flags for whether a line `starts_inside` or `ends_inside` a quoted field.

    Each line either resets the quote state to a fixed value, preserves it, or toggles it. The
    current state is the one set by the last reset, inverted once for each toggle since then.
    """
    line = col("line")
    unclosed_pattern = _record_pattern(_OPEN_FIELD)
    open_if_outside = col("if_outside")
    open_if_inside = col("if_inside")
    lines_df = _FILE_LINES.total_before(
        lines_df.withColumns(
            {
                "if_outside": line.rlike(unclosed_pattern),
                "if_inside": _prepend_open_quote(line).rlike(unclosed_pattern),
            }
        ),
        flips=(open_if_outside & ~open_if_inside).cast("int"),
        line_offset=octet_length(line) + 1,
    )
    is_toggled = col("flips") % 2 == 1
    reset_state = when(open_if_outside == open_if_inside, open_if_outside != is_toggled)
    in_quotes = coalesce("settled", lit(False)) != is_toggled
    return _FILE_LINES.latest_before(lines_df, settled=reset_state).withColumns(
        {
            "starts_inside": in_quotes,
            "ends_inside": when(in_quotes, open_if_inside).otherwise(open_if_outside),
        }
    )


def _record_pattern(last_field: str) -> str:
    return rf"\A(?:{_FIELD},)*+{last_field}\z"


def _prepend_open_quote(line: Column) -> Column:
    """Prepend a quote so that a line starting inside a quoted field can be matched on its own."""
    return concat(lit('"'), line)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, bool]:
    """Return the lines of the files and whether any file is split. Each block of a split file
    becomes a separate timeline slice."""
    metadata = col("_metadata")
    line = col("value")
    text_df = spark.read.text(list(paths), lineSep="\n")
    is_split = metadata.file_block_length < metadata.file_size
    lines_df = text_df.select(
        metadata.file_path.alias("file_name"),
        when(is_split, metadata.file_block_start + 1)
        .otherwise(UNSLICED)
        .alias(SLICE_COLUMN),
        monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
    )
    if text_df.filter(is_split).isEmpty():
        # With a constant slice, Catalyst prunes the passes that propagate counts between blocks.
        return lines_df.withColumn(SLICE_COLUMN, lit(UNSLICED)), False
    # Materialize so those passes see the same blocks; separate scans may split a file differently.
    return pin(lines_df), True


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string, or return null if invalid. Numbers must use plain notation and need no rounding."""
    if isinstance(data_type, DecimalType):
        digits = rf"(?=\.?[0-9])[0-9]*+(?:\.[0-9]{{0,{data_type.scale}}}+0*+)?"
    elif isinstance(data_type, IntegralType):
        digits = "[0-9]++"
    else:
        return text.try_cast(data_type)
    return when(text.rlike(rf"\A *+[+-]?{digits} *+\z"), text.try_cast(data_type))
