"""Silver layer: one clean row per incident with derived features and the label, and a leakage-free ML table."""
