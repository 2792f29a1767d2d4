"""I/O for landing folders, stored tables, the catalog and exports."""
