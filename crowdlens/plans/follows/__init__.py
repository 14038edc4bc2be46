"""Follow graph analysis: connected components, clustering and community detection."""
