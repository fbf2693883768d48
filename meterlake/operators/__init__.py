"""DataFrame-to-DataFrame transforms: parsing, enrichment joins,
aggregations and keyed loads."""
