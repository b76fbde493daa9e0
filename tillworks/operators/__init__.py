"""DataFrame transformations: the shop's business rules and their shared building blocks."""
