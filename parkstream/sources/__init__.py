"""Scans of stored tables and landed pages, and the sinks that write results."""
