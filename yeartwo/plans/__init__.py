"""Named reports and views.

Every plan takes a SparkSession and a folder, which may be a loaded warehouse or a set of Parquet
extracts, and returns a DataFrame. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL queries; the tests verify that both produce the same results.
"""
