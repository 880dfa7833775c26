"""Dining and viewing pipelines, built from the functions, operators and sources packages."""
