"""Write full tables using the store's write mode."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from claimloom.settings import WriteMode
from claimloom.sources.tables import Month, MonthlyTable

# These modes leave stale rows in the table, so changes recorded for those rows remain pending.
NON_OVERWRITE_MODES = (WriteMode.APPEND, WriteMode.IGNORE)


def raise_if_tables_exist(tables: Iterable[MonthlyTable], mode: WriteMode) -> None:
    """In `error` mode, raise FileExistsError before anything is written if any of a layer's tables exists."""
    if mode == WriteMode.ERROR and (
        existing_paths := [table.path for table in tables if table.exists()]
    ):
        raise FileExistsError(
            f"The write mode is 'error', and these tables exist: {existing_paths}"
        )


def write_with_mode(
    table: MonthlyTable, df: DataFrame, mode: WriteMode, clustered: bool = False
) -> set[Month]:
    """Create the table if missing, otherwise append, overwrite or skip based on `mode`. Return the months written."""
    raise_if_tables_exist([table], mode)
    if mode == WriteMode.OVERWRITE or not table.exists():
        return table.overwrite(df, clustered)
    return table.append(df, clustered) if mode == WriteMode.APPEND else set()
