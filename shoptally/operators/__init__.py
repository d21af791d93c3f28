"""DataFrame -> DataFrame operators of the statistics jobs."""
