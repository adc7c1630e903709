"""Spark jobs for music metadata that build an artist view from playlists."""

__version__ = "0.1.0"
