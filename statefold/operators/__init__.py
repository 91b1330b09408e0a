"""DataFrame transformations for transition systems."""
