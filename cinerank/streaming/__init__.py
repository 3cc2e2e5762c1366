"""Streaming of cinerank."""
