"""Column expressions for service names and report row labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from subtally.conventions import MONTH_TOTAL_LABEL, SUBTOTAL_RANK, TO_DATE_LABEL


def canonical(column: str, aliases: Mapping[str, str]) -> Column:
    """Map values to their canonical names using `aliases`, leaving unmapped values unchanged."""
    name = col(column)
    return coalesce(
        *(
            when(name == alias, canonical_name)
            for alias, canonical_name in aliases.items()
        ),
        name
    )


def day_label_rank(column: str) -> Column:
    """Return a row label's sort key: the day number, 32 for a subtotal, or null otherwise."""
    label = col(column)
    return when(label.isin(MONTH_TOTAL_LABEL, TO_DATE_LABEL), SUBTOTAL_RANK).when(
        label.rlike(r"\A[0-9]+\z"), label.try_cast("int")
    )
