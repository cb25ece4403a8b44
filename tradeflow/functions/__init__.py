"""Column expressions: message codec, rule checks, route names and times.

Everything here returns a :class:`pyspark.sql.Column`, so it works the same on
batch and streaming DataFrames and stays inside whole-stage code generation.
"""
