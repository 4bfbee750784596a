"""DataFrame transformations that do not read data sources or depend on the current time."""
