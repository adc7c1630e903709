"""Reports on genres, people, playlists and deliveries. They count artists, not fact rows."""
