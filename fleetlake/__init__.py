"""fleetlake: fleet telemetry and asset analytics on Spark.

The package turns raw broker messages, landed registry, assignment, fuel and
maintenance feeds into safety facts, versioned histories and fleet reports.
Everything is expressed with the DataFrame API so Catalyst plans the work and
Spark partitions and shuffles it; Python only declares the plans.

Layout:

- ``sources``   readers and writers: parquet tables, broker topics, CSV, dated landing, zone JSON.
- ``functions`` column expressions: time and date parsing, geometry, flags.
- ``operators`` DataFrame -> DataFrame building blocks (decode, zones, history, fuel, ...).
- ``plans``     complete jobs over a folder of tables, one function per report.
- ``streaming`` Structured Streaming jobs and idempotent sinks.
"""

__version__ = "0.1.0"
