"""DataFrame transformations for cleaning, indexing, searching and reporting."""
