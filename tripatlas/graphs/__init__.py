"""Graph algorithms with zones as nodes and the trips between them as edges."""
