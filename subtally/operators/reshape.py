"""Pivot, unpivot and transpose aggregated data for report sheets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

_LABEL = "label"


def pivot_values(
    df: DataFrame,
    index: Sequence[str],
    pivot_column: str,
    value_column: str,
    columns: Mapping[str, int],
) -> DataFrame:
    """Pivot `value_column` to one row per `index`. `columns` maps each output column name to a
    value of `pivot_column`. There must be at most one input row per index and pivot value; missing
    combinations are null.
    """
    cells = map_from_entries(collect_list(struct(pivot_column, value_column)))
    return (
        df.groupBy(*index)
        .agg(cells.alias("_cells"))
        .selectExpr(
            *index, *(f"_cells[{key}] AS {name}" for name, key in columns.items())
        )
    )


def day_columns(day_count: int) -> dict[str, int]:
    """Map the column names 'd01', 'd02', ... to their day of the month."""
    return {f"d{day:02d}": day for day in range(1, day_count + 1)}


def with_row_number(
    sheet: DataFrame, order_by: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Prepend a row number starting at 1. The window runs in a single partition, so use this only
    for sheets whose size is bounded by a name list or calendar, not by a fact table."""
    return sheet.select(row_number().over(Window.orderBy(*order_by)).alias(name), "*")


def pivot_sum(
    df: DataFrame,
    index: str,
    pivot_column: str,
    value_column: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot on `pivot_column` and sum `value_column`, with one row per `index` and one column per label.

    Labels can be any string. Column names match them as closely as Spark allows, and the exact
    label is stored in the column metadata for `column_labels` to read.
    """
    names = _make_unique_column_names(labels, taken=index)
    sums = (
        F.sum(when(col(pivot_column) == label, col(value_column))).alias(
            name, metadata={_LABEL: label}
        )
        for name, label in zip(names, labels, strict=True)
    )
    return df.groupBy(index).agg(*sums) if labels else df.select(index).distinct()


def column_labels(wide_df: DataFrame, index: str) -> list[str]:
    """Return the labels of all columns except `index`, in order."""
    return [
        field.metadata.get(_LABEL, field.name)
        for field in wide_df.schema
        if field.name != index
    ]


def row_values_array(wide_df: DataFrame, index: str) -> Column:
    """Return an array of the row's values from all columns except `index`, in order."""
    value_columns = [_quoted_column(name) for name in wide_df.columns if name != index]
    return array(*value_columns) if value_columns else array().cast("array<bigint>")


def unpivot(
    wide_df: DataFrame, index: str, label_column: str, value_column: str
) -> DataFrame:
    """Reverse `pivot_sum`, returning one (`index`, `label_column`, `value_column`) row per cell."""
    labels = lit(column_labels(wide_df, index)).cast("array<string>")
    cells = arrays_zip(labels, row_values_array(wide_df, index))
    return wide_df.select(index, inline(cells).alias(label_column, value_column))


def transpose(
    wide_df: DataFrame, index: str, index_values: Sequence[str], header: str
) -> DataFrame:
    """Transpose a table: the rows identified by `index_values` become columns, and each non-index
    column becomes a row with its label in `header`."""
    return pivot_sum(
        unpivot(wide_df, index, header, "_cell"), header, index, "_cell", index_values
    )


def _make_unique_column_names(labels: Sequence[str], taken: str) -> list[str]:
    """Append underscores to labels that would collide as case-insensitive Spark column names."""
    used = {"", taken.casefold()}
    names = []
    for name in labels:
        while name.casefold() in used:
            name += "_"
        used.add(name.casefold())
        names.append(name)
    return names


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
