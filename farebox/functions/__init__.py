"""Column-level helpers: exact money arithmetic, keys, sized joins and written copies."""
