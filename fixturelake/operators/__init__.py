"""DataFrame -> DataFrame operators: staging, marts, standings, checks, loading."""
