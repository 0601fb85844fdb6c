"""Readers, declared schemas, writers and the stage-table workspace."""
