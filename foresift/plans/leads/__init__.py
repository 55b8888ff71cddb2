"""Sales lead scoring: point-in-time features, models, daily rankings and evaluation."""
