"""Operators: batching, feature encoding, class weighting, training and scoring."""
