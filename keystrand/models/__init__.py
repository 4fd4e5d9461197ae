"""Models trained on historical readings to provide better baselines than a single fixed jump rule."""
