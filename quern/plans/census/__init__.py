"""Census jobs: rate reports and income classifier training, tuning and explainability."""
