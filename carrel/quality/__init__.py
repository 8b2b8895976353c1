"""Pre-load data quality checks that preview cleaning results and report issues in the raw feeds."""
