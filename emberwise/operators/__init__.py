"""DataFrame -> DataFrame building blocks, estimators and their fitted models."""
