"""Indexes and read-optimized copies of the tables, and the searches they speed up."""
