"""Readers for the bus, its landed copy and the service's tables."""

from tradeflow.sources.tables import read_table, TABLE_FILES
from tradeflow.sources.bus import (BUS_SCHEMA, FEED_COLUMNS, read_bus, read_bus_stream)

__all__ = ["read_table", "TABLE_FILES", "BUS_SCHEMA", "FEED_COLUMNS", "read_bus", "read_bus_stream"]
