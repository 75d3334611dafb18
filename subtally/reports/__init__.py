"""DataFrame transformations for the daily rollups and the report sheets built from them."""
