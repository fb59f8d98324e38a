"""Readers and writers for input tables, CSV exports, saved models, result sets and job state."""
