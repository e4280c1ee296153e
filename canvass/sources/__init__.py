"""Readers and writers for the survey, lookup and game tables."""
