"""earshot: listening-history analytics as Spark DataFrame jobs.

The library turns music-streaming history exports and service feeds into
listening reports, rankings, time profiles and live playback boards. Every
operator is a plain function from DataFrames to a DataFrame, so operators
chain with ``DataFrame.transform`` and every listener is handled in one job.

Sub-packages:

- ``earshot.functions``: column expressions (time parsing, rounding, labels).
- ``earshot.sources``: readers for uploaded archives, JSON trees and tables,
  plus JSON and Parquet writers.
- ``earshot.operators``: filters, aggregations, rankings and feed operators.
- ``earshot.plans``: composed reports and the named jobs that read a folder of
  tables and return a result.
- ``earshot.streaming``: Structured Streaming versions of the monitors and
  running aggregates.
"""

__version__ = "0.1.0"
