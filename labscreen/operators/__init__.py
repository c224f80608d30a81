"""DataFrame transformations. They write nothing except scratch data."""
