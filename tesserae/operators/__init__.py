"""Frame-level operators composed from DataFrame operations."""
