"""Column expressions shared by all jobs: conversions, JSON text, names and dates."""
