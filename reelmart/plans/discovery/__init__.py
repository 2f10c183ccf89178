"""User-movie graph analytics: movie similarity, connected components, community detection and fraud detection."""
