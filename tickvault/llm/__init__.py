"""Preparing text, web pages and embeddings for model training, one module per job."""
