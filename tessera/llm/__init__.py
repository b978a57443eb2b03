"""Preparation of training text: filtering, deduplication, decontamination, mixing, search and output.

Each module holds one operator with its own parameters; :mod:`tessera.llm.jobs` applies them to
the tables ``documents``, ``benchmark``, ``labels`` and ``embeddings`` of a folder.
"""
