"""Preparing text for training language models: cleaning, de-duplication, mixing and packing."""
