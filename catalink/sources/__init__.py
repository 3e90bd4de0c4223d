"""Sources and sinks: typed table reads, CSV, keyed JSON, JSON records and atomic commits."""
