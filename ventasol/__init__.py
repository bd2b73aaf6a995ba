"""Spark jobs for studying how weather variability moves the output and income of wind and solar plants.

The package turns hourly capacity factors into per-plant market-model input, turns market-model results
into hourly prices and plant profitability, resamples annual profits into lifetime income distributions,
validates modelled profiles against observations and compares versions of model input. Every job is a
lazy chain of DataFrame operations that handles all weather scenarios at once.

Sub-packages:

- ``functions``: column expressions (parsing, rounding, name rules).
- ``sources``: typed readers for the input tables and result files.
- ``operators``: DataFrame -> DataFrame building blocks, grouped by workflow.
- ``plans``: whole jobs taking ``(spark, data_dir)``; these are what users run.
- ``streaming``: incremental monitors over arriving result files.
- ``sinks``: writers for partitioned tables, per-scenario CSV exports and reports.
"""

__version__ = "0.1.0"
