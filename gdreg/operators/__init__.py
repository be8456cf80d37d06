"""Distributed building blocks: datasets, moments, gradients, descent, metrics, scoring."""
