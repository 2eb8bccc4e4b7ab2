"""DataFrame operators: key resolution, reports, lookups and response bodies."""
