"""Streaming jobs that incrementally update output tables from an append-only source table.

Each call processes all available files and then stops. Call it again with the same ``out_dir`` to resume from
the checkpoint.
"""
