"""Per-card features, built from card, transaction and merchant DataFrames."""
