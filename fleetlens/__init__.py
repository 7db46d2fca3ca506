"""fleetlens: sensor-fleet analytics and predictive maintenance on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column functions (``functions``), readers and writers (``sources``), end-to-end
jobs over the fleet tables (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs as Spark plans; Python runs on executors only
for sequential recurrences, binary record formats and per-series model fits.
"""

__version__ = "0.1.0"
