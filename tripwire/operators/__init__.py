"""Distributed operators: splits, metrics, curves and model fitting."""
