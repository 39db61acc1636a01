"""Scans of input tables and text-line tables, and sinks."""
