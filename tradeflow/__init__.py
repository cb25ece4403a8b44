"""tradeflow: validate and route trade messages with Spark.

Trade messages arrive as JSON bodies on a message bus. tradeflow decodes them
into typed rows, checks every trade against the rule set of its asset class,
gives each row one disposition (alert, routed, undetermined, unroutable) and
writes it to a destination named from the data, in batch or as a checkpointed
Structured Streaming job. Around that core it offers data-quality profiles of
the bus, replay and restart tools for consumers, and analytics over the
current version of each trade.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and pipeline the work; Python runs inside tasks only where a store
client or a model needs it.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
