"""Payment fraud detection based on 90-day account profiles."""
