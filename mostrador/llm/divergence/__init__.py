"""Audit the divergence between the term distributions of a corpus's sources."""
