"""blotter: batch and streaming analytics for city incident records on Apache Spark.

The package loads yearly CSV extracts of incident records against a fixed
22-column schema, derives calendar days and months from the 12-hour text
timestamps, stores the rows month-partitioned and sorted by offense type, and
publishes the dashboard summaries.  Around that pipeline it offers the
cleaning, change-feed, quality, trend and spatial jobs a data team runs on the
same records.  Everything is expressed with the DataFrame / Spark SQL API so
Catalyst can prune, push down and partially aggregate.
"""

__version__ = "0.1.0"
