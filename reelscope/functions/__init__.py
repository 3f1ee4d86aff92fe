"""Column expressions: cleaning rules, scoring rules, filters and tag helpers.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""
