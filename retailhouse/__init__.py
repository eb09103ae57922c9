"""retailhouse: a retail sales warehouse built on Spark DataFrames.

The library lands raw retail feeds (sales lines, competitor price checks,
exchange rates, product catalogs, promotions, CSV files and JSON payloads),
cleans them into staging, loads a star schema with upserts, inferred
dimension members, load history and key checks, and answers reporting
queries over the result.

Sub-packages:

* ``sources``   - reading feeds, JSON payloads, CSV text and files.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - pure DataFrame transformations (cleaning, merges, checks,
  dimensions, facts, analytics, profiling).
* ``plans``     - the warehouse storage layer and the load pipelines.
* ``streaming`` - Structured Streaming versions of the continuous loads.
"""

__version__ = "0.1.0"
