"""Storage for results and intermediate tables on the shared file system."""
