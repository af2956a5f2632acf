"""DataFrame operators for text aggregation, weighting, feature selection, evaluation and skew handling."""
