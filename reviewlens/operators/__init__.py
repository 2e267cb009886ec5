"""Operators: ``DataFrame -> DataFrame`` steps that partition and shuffle on Spark."""
