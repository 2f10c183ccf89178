"""Models trained on warehouse data. Each takes its training data and prediction data as separate inputs."""
