"""Readers for the inputs of an archive, each with an explicit schema."""
