"""Feature engineering, fraud models, training and evaluation."""
