"""Batch jobs that move data from the sources through the lake layers into the warehouse."""
