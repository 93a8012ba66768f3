"""wayline: Spark jobs for landed flight files and taxi trip records.

The library loads flight CSV folders into tables (in batch or as a
checkpointed stream), labels each flight with its delay cause, summarises
taxi trips per pickup date and zone, applies trip redeliveries, and
reconciles every output table with its source.  All work is expressed with
the DataFrame / Spark SQL / Structured Streaming APIs so Catalyst plans it
and it scales with the cluster.
"""

__version__ = "0.1.0"
