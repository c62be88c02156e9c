"""Helpers for embedding small Python values as literals in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sent to Spark in one call (``lit`` makes one call per element)."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
