"""The gradient-boosted readmission model: features, training and explanations."""
