"""DataFrame-to-DataFrame operators: features, rule scores, analysis and their shared primitives."""
