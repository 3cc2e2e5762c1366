"""Sources of cinerank."""
