"""Resolve playlist requests to the credited artists and their catalogue records."""
