"""aerowx: Spark jobs for home weather-sensor and aircraft-transponder telemetry.

Two radio feeds are handled:

* weather-sensor decoder output (one JSON object per reading), stored as
  documents with a measurement, a time, ``tags`` and ``fields``;
* SBS-1 / BaseStation aircraft messages (22 comma-separated values per line).

The package turns both feeds into partitioned Parquet tables, in batch or with
Structured Streaming, and offers DataFrame operators for the monthly and
weekly reports, the dashboard panels, flight and track reconstruction and
table maintenance.  Every operator is a pure ``DataFrame -> DataFrame``
function built from Spark SQL expressions; ``aerowx.plans`` binds them to a
folder of input tables with the default report parameters.
"""

__version__ = "0.1.0"
