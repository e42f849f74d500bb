"""DataFrame -> DataFrame analyses.  No operator creates a session, changes
settings or collects rows; each returns a lazy plan."""
