"""Business rules as DataFrame transformations, shared by the batch and streaming jobs."""
