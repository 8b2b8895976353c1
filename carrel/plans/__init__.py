"""Jobs that write to the warehouse: the load, its steps, and repairs to previously loaded data."""
