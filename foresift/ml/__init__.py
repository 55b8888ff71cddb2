"""Feature preparation, models and model selection on MLlib."""
