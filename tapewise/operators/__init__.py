"""DataFrame operators: access extraction, catalog, retention, reports, lags, jobs, checks."""
