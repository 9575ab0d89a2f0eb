"""Tillhouse: a Spark pipeline that loads raw retail exports through bronze and silver layers into a star schema."""

__version__ = "0.1.0"
