"""Infer missing product attributes from the catalogue to improve deal rule coverage."""
