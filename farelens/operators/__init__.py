"""DataFrame transformations. Operators write no tables, only intermediate scratch data between passes."""
