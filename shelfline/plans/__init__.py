"""Business logic for the catalog, shop and store, expressed as DataFrame transformations."""
