"""Structured Streaming version of the nightly run."""
