"""Table maintenance: data repairs, archiving, integrity checks, schema changes and validated loads."""
