"""Models trained on reader and subscriber history."""
