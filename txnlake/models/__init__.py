"""Fraud models with MLlib: training sets, splits, weights, training, metrics,
registry and batch scoring.  Data stays distributed throughout."""
