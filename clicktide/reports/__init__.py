"""Product, brand, audience and page reports built from the master dataset."""
