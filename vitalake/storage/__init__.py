"""Storage layer for output datasets, versioned tables and intermediate results."""
