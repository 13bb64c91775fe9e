"""Models trained on the logs, each with its own held-out evaluation."""
