"""Interaction matrices, latent factors and text embeddings."""
