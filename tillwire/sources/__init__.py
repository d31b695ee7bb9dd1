"""Data sources and sinks: input tables, saved tables, request files and the central service."""
