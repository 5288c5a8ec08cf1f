"""Profile the denormalised legacy shop data, normalise it, and merge it into the live shop."""
