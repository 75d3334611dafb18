"""Run user-supplied Spark SQL against named tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.periods import as_date


def run_sql(
    spark: SparkSession,
    query: str,
    params: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query, binding each `:name` marker to `params[name]`.

    Parameters are never interpolated, and a missing one raises an error. Those ending in `_date`
    must be dates or ISO strings. `tables` are registered as temp views for this query only.
    """
    bound_params = {
        name: as_date(value).isoformat() if name.endswith("_date") else value
        for name, value in (params or {}).items()
    }
    tables = tables or {}
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in tables
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query, args=bound_params)
    finally:
        for name in tables:
            if name in shadowed_views:
                shadowed_views[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)
