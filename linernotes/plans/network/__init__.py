"""Artist network analysis based on shared tracks and playlists."""
