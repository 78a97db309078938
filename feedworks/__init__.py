"""feedworks: Spark jobs that turn messy delimited feeds into typed warehouse tables.

Subpackages:
  functions  - column expressions for tolerant parsing (dates, times, numbers, coordinates)
  sources    - reading and landing raw feeds, header checks
  operators  - generic relational, ranking and graph operators
  plans      - dataset cleaners and the analytical queries built on them
  sinks      - warehouse tables: create, append, full refresh, partition merge
  streaming  - incremental ingest and running counts with Structured Streaming
"""

__version__ = "0.1.0"
