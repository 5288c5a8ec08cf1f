"""Schema definitions and utilities for reading and publishing the shop's tables."""
