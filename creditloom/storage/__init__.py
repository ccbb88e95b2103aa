"""Result storage: scratch space, versioned folders and the Parquet tables they contain."""
