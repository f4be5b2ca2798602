"""Scalar functions built from native column expressions. None of them raises on invalid input."""
