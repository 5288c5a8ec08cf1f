"""Synthetic shop datasets of any size, for load testing and training."""
