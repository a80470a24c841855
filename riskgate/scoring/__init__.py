"""Risk models: categorical encoders, the stored random forest, external models and training."""
