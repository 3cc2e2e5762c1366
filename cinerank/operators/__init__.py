"""Operators of cinerank."""
