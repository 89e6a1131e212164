"""Preparation of training text: filtering, de-duplication, privacy and packing of document tables."""
