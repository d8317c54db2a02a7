"""Reading sources and seeds, and the stored-table layout that sinks write."""
