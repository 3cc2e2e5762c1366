"""Plans of cinerank."""
