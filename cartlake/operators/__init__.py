"""Generic DataFrame transformations, independent of the marketplace schema."""
