"""Build and maintain the artist view, which joins catalogue records with biographies."""
