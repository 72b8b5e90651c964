"""The output of a layer job, consumed by the quality gate and the load audit."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.sources.tables import Month


@dataclass(frozen=True)
class TableOutput:
    """A job's output for a single table.

    Attributes:
        rows: The delivered rows, the refreshed months, or the whole table after a full build. A no-op job
            also returns the whole table, so that a rerun cannot bypass a failed quality gate.
        source: The input that `rows` was derived from, or None if it does not need to be counted.
        months: The months that were refreshed, or None if the output is not limited to specific months.
        dropped: The input row count minus the output row count, used when `source` is None.
    """

    rows: DataFrame
    source: DataFrame | None = None
    months: Collection[Month] | None = None
    dropped: int = 0
