"""Generic DataFrame operators used by the jobs. They contain no library-domain logic."""
