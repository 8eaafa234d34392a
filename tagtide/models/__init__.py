"""Models trained on tweets."""
