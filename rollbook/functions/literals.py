"""Literals that are too large to build element by element."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from JSON, since ``F.lit`` makes several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
