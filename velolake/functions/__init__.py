"""Column builders: JSON value inspection, cleaning and time helpers."""
