"""DataFrame-to-DataFrame operators: cleaning, encoding, profiling, features, splits, metrics and models."""
