"""Demand models: features, training, scoring, storage and evaluation."""
