"""DataFrame transformations. Each processes all companies in a single query plan."""
