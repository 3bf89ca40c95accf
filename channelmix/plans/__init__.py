"""Composed jobs: the attribution run, its published tables and the named
queries built from them."""
