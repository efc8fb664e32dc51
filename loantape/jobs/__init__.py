"""Batch jobs. Each reads the output of an upstream job and writes its own."""
