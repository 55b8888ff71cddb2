"""Credit approval classification: preprocessing, class balancing, tuning and evaluation."""
