"""Read a raw clinical export from the source system: four CSV files with headers and many unused columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructField

from claimloom.functions.text import parse_double
from claimloom.schemas import NUMBER, get_input_schema
from claimloom.sources.feeds import CSV_DIALECT

# The file name of each export table, and the headers that differ from their column names by more than case.
FILE_NAMES = {
    "export_claims": "claims.csv",
    "export_transactions": "claims_transactions.csv",
    "export_patients": "patients.csv",
    "export_providers": "providers.csv",
}
HEADER_BY_COLUMN = {
    "txn_type": "type",
    "first_name": "first",
    "last_name": "last",
    "provider_name": "name",
}

# Columns that some versions of the source system do not export.
OPTIONAL_COLUMNS = ("status1", "outstanding1", "outstandingp", "notes")


@dataclass(frozen=True)
class CsvExport:
    """Reads the export tables from a directory of CSV files, selecting columns by header name.

    Quoted fields may contain newlines, so each file is read by a single task. Supply a large table as a directory
    of part files, named like the file it replaces.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read an export table. For transactions, `row_no` is a struct that sorts in file order, not a number."""
        table_schema = get_input_schema(name)
        reader = self.spark.read.options(header="true", multiLine="true", **CSV_DIALECT)
        raw_df = reader.csv(f"{self.folder}/{FILE_NAMES[name]}")
        headers = {header.lower() for header in raw_df.columns}
        return raw_df.select(
            *(
                _parse_column(column, headers).alias(column.name)
                for column in table_schema
            )
        )


def _parse_column(column: StructField, headers: set[str]) -> Column:
    if column.name == "row_no":
        return struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
    header = HEADER_BY_COLUMN.get(column.name, column.name)
    if header not in headers and column.name in OPTIONAL_COLUMNS:
        return lit(None).cast(column.dataType)
    return parse_double(header) if column.dataType == NUMBER else col(header)
