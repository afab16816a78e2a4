"""Storage layer: date-partitioned tables, versioned releases and the JSON archive."""
