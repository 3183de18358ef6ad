"""Spark jobs for incident reports: decoding, validation, event-time window counts, map data and keyed sinks."""
