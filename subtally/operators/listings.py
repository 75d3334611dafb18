"""Operators for the service and channel lists, which determine what the reports include."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtally.conventions import LISTING_STATUS_ACTIVE
from subtally.functions.names import canonical

# The spreadsheet column limit, minus one column for the row labels.
MAX_LISTED_NAMES = 16_383


def filter_active_rows(listing: DataFrame) -> DataFrame:
    """Return the active rows of a service or channel list, including duplicates."""
    return listing.filter(col("status") == LISTING_STATUS_ACTIVE)


def active_services(
    services: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return distinct active service names. A canonical name is active if any of its aliases is."""
    canonical_name = canonical("service_name", aliases or {})
    return (
        filter_active_rows(services)
        .select(canonical_name.alias("service_name"))
        .distinct()
    )


def active_channels(channels: DataFrame) -> DataFrame:
    """Return the distinct non-null names of active channels."""
    return filter_active_rows(channels).select("channel").dropna().distinct()


def collect_sorted_names(names: DataFrame) -> list[str]:
    """Collect the non-null values of a single-column DataFrame in code point order. Raise
    `ValueError` rather than truncate if there are too many to use as columns."""
    rows = names.dropna().take(MAX_LISTED_NAMES + 1)
    if len(rows) > MAX_LISTED_NAMES:
        raise ValueError(f"the list holds more than {MAX_LISTED_NAMES} names")
    return sorted(name for (name,) in rows)
