"""Table storage: writes, reads and catalog registration."""
