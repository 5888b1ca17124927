"""Data quality: row-level rules, table-level checks and suites that run both."""
