"""Readers and writers for source tables, CSV files, lake directories, versioned tables and saved models."""
