"""Utilities for running safely at scale: shared scratch storage, size checks and skew handling."""
