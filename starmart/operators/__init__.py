"""Cleaning, key generation, the star load, integrity checks and table changes."""
