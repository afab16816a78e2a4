"""Price history, marts and market reports from daily JSON snapshots of a model catalogue."""

__version__ = "0.1.0"
