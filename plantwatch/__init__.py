"""plantwatch: machine telemetry analytics on Spark.

Decodes raw sensor messages from a message bus, stores readings, fits
per-machine normal ranges (tail quantiles and interquartile fences), flags
readings outside those ranges in batch or as they arrive, keeps an anomaly
log, turns anomalies into rate-limited alerts and returns chart-ready
series for readings, anomalies and host and broker metrics.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so the same code serves batch jobs and streams.
"""

__version__ = "0.1.0"
