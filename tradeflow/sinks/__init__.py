"""Writers for routed trades, alerts, documents and outbound messages."""
