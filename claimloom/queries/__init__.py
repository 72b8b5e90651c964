"""Built-in queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Each query runs end to end on its own. Intermediate data is written to a new directory under
`spark.checkpoint.dir`, and the path is logged. To maintain a persistent store across daily runs, use
`claimloom.plans.refresh` instead, and build reports from that store with `claimloom.plans.reports`.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
