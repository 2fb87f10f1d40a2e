"""Machine learning models for listings, with distributed training and inference."""
