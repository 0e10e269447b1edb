"""DataFrame transformations that build features and reports."""
