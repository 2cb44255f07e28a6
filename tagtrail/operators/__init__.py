"""DataFrame -> DataFrame jobs over the export and the raw telemetry."""
