"""Urban traffic and air-quality telemetry on Apache Spark.

Readings land as JSON files, are ingested incrementally into a raw bronze
table, typed and filtered into a silver table, and aggregated per sensor and
five-minute event-time window into gold metrics with a critical-CO2 flag.
Reports for dashboards, data quality and statistics run over those layers.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
