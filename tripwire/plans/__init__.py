"""End-to-end jobs composed from the sources and operators."""
