"""DataFrame operators: incremental selection, merges, schema handling, profiling,
reconciliation and feed quality checks."""
