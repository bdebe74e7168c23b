"""Batch jobs that build the bronze layer from downloads and the silver layer from bronze."""
