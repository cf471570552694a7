"""Declared schemas, table readers, sinks and the shared work folder."""
