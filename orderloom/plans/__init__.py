"""Batch jobs that build, validate and report on the star schema."""
