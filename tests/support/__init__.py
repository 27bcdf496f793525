"""Shared test utilities: synthetic row builders and result comparison helpers."""
