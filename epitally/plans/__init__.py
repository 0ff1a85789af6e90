"""Query plans: each public function takes (spark, tables_dir) and returns a DataFrame.

The building blocks below them take and return DataFrames, so a job can chain
them without re-reading its input.
"""
