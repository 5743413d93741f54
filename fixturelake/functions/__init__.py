"""Column-level building blocks: JSON paths, canonical payloads, match rules."""
