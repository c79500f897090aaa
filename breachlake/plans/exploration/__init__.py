"""Exploratory analysis of the Silver layer: an overview, three hypotheses and rankings."""
