"""DataFrame transformations shared by batch plans and streaming jobs."""
