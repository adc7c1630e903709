"""Readers and writers for snapshot tables, files, topics and incrementally committed tables."""
