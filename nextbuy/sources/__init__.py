"""Storage layer: tables, JSON documents, scratch space and the model registry."""
