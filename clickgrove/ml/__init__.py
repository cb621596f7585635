"""Random forest training, tuning, persistence, scoring and explainability."""
