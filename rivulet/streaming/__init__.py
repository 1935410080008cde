"""Streaming sinks, keyed tables and checkpoint handling."""
