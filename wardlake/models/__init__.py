"""Models trained on loaded data to validate or repair incoming records."""
