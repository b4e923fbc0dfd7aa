"""Analyses implemented as pure DataFrame transformations."""
