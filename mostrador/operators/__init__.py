"""DataFrame transformations shared across jobs."""
