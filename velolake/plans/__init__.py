"""Composed jobs over a lake, and the named queries built on them."""
