"""Jobs that train models on the feeds to impute, reconstruct or correct their values."""
