"""Table contracts, gold extracts, layer runs and the reports built on them."""
