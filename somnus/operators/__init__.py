"""DataFrame -> DataFrame operators keyed by subject."""
