"""Structured Streaming forms of the load and refresh jobs."""
