"""Extractors, star-schema loads, reports and governance jobs."""
