"""Statistical models: prediction, smoothing, raking, clustering and record linkage."""
