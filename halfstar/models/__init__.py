"""Training, tuning, evaluation and persistence of rating models."""
