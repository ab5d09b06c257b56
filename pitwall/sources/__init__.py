"""Readers for drops and stored tables, and the sinks that store tables."""
