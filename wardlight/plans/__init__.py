"""Named jobs and reports. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a companion `_sql` module with DuckDB SQL reference queries for its
exact results, which the tests compare against the Spark output.
"""
