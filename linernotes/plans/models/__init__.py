"""Deterministic models that impute missing metadata and describe playlists."""
