"""Embed small lookup tables in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which Spark parses once at planning time."""
    return from_json(lit(json.dumps(value)), data_type)
