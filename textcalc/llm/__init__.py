"""Preparation of training text: removal of copies, screening, mixing, scoring, sharding."""
