"""Preparation of text and embedding tables for language-model training."""
