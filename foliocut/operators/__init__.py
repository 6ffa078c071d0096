"""DataFrame operators for profiling and trimming files, and for skew-safe joins and windows."""
