"""Load the knowledge graph and audit it for data quality issues that affect artist biographies."""
