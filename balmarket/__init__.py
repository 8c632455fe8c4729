"""Spark jobs for electricity balancing-market prices.

Subpackages:

- ``sources``: raw line tables (Parquet) and the tab-separated export files.
- ``functions``: text conversions (null tokens, times, numbers, labels).
- ``operators``: DataFrame -> DataFrame steps (landing, eligibility, hourly
  aggregation, the report, profiles).
- ``plans``: jobs of a session and a folder of line tables.
- ``sinks``: report and landing writers.
- ``streaming``: the same jobs kept current from line streams.
"""

__version__ = "0.1.0"
