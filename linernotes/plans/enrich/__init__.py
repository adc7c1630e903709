"""Enrich artist ids with biographical facts from the knowledge graph."""
