"""Find prefixes shared between conversations, so that a model only has to process each prefix once."""
