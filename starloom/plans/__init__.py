"""Warehouse loads, the refresh job, and reports over the source tables."""
