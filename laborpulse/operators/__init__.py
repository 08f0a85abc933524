"""General DataFrame operators: lookups, frequencies, cohorts, pivots, versions."""
