"""Churn models on MLlib: feature encoding, training, backtesting, explainability and hyperparameter tuning."""
