"""Jobs that fit and apply statistical and machine learning models."""
