"""DataFrame -> DataFrame transformations used by the jobs."""
