"""Lazy ``DataFrame -> DataFrame`` operators of the fraud workload."""
