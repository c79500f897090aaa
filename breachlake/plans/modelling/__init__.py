"""Decision trees that predict whether an incident has high impact."""
