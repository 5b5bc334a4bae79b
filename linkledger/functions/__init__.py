"""Scalar column helpers shared by the operators."""
