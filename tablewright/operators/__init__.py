"""Operators that clean, validate, profile and combine tables without calling a model."""
