"""Data quality reports and quarantines for issues that lenient cleaning would silently ignore."""
