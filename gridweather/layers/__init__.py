"""DataFrame-to-DataFrame transformations between layers."""
