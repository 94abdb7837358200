"""Schemas, readers, writers, stored layers and versioned snapshots."""
