"""Readers and writers: delimited text, sparse sample files, saved models and stored tables."""
