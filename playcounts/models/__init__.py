"""Models trained on play data, each with an evaluation metric."""
