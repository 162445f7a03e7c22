"""Preparing text corpora for training language models: one module per operation, and
the ready-made jobs in :mod:`starloom.llm.jobs`."""
