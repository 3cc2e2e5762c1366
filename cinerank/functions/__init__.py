"""Functions of cinerank."""
