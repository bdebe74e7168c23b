"""Column expressions built from column names.

All of them use built-in Spark functions, return null instead of failing on invalid values, and
behave the same with ANSI mode on or off.
"""
