"""DataFrame transformations that process all leagues and seasons at once."""
