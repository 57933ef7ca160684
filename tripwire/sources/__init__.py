"""Readers for the sensor tables and the raw export files."""
