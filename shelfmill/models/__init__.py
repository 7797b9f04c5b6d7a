"""Models trained on the catalog and the reviews."""
