"""End-to-end jobs built from the sources, functions and operators."""
