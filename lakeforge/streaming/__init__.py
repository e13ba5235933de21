"""Rollups kept current from a stream of log files."""
