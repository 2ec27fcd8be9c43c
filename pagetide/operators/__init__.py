"""DataFrame transformations. Their only writes are intermediate results in scratch space."""
