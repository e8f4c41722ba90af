"""Storage utilities for output directories, the shared workspace and incrementally updated tables."""
