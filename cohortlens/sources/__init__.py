"""Readers of the stored feeds, parsing of uploaded CSV lines, and sinks."""
