"""Names for helper columns beside columns that a caller chose."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``rows`` is called so (upper and lower case are equal)."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
