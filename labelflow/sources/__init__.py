"""Typed reads of the input tables and writers of job outputs."""
