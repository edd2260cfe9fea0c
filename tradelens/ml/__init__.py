"""Churn prediction and behavioural clustering with MLlib. The driver collects only counts, categories and models."""
