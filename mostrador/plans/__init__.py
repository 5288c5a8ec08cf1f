"""The batch jobs. Each takes a session and a data folder and returns its report as a DataFrame.

Jobs that change or build tables also take ``out_dir`` and publish there; their input is never modified.
The ``.sql`` file beside a job states the same result in DuckDB's SQL, and the tests compare the two.
"""
