"""DataFrame-in, DataFrame-out operators: profiling, rollups, features, models, patterns, scaling."""
