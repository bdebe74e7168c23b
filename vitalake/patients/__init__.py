"""Longitudinal jobs that link hospital stays by pseudonymous patient key."""
