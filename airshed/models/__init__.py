"""Feature selection, model training and scoring."""
