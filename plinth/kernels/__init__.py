"""NumPy helpers that Spark tasks apply to one Arrow batch of geometries at a time."""
