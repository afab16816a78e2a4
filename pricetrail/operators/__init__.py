"""Generic DataFrame operators for keyed snapshots and histories, with no price-specific logic."""
