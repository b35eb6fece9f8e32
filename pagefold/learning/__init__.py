"""Spark ML models trained on the archive as an alternative to hand-written rules."""
