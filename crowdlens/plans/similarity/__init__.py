"""Similarity search for obfuscated nicknames, related words and documents, and embeddings."""
