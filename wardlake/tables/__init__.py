"""Lazy DataFrame transforms and schema definitions for the silver, gold and warehouse tables. Performs no I/O."""
