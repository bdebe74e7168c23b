"""Public-health and hospital indicators computed from the cleaned records."""
