"""DataFrame transforms used by the jobs."""
