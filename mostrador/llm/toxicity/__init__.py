"""Score toxicity with a small bidirectional GRU over word and character features, trained in NumPy."""
