"""Composite jobs: nightly loads, incremental standings, building and publishing marts."""
