"""Named jobs over the service's tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables (``<root>/<table>.parquet``). Jobs only build plans;
nothing is collected to the driver.
"""
