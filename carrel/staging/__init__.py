"""Parse the loan table and raw export files into typed staging tables."""
