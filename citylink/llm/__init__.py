"""Operators of a training-data pipeline over documents, web pages and embeddings.

Each module holds one operator with its own general interface; :mod:`citylink.llm.queries` names
the ready-made jobs that apply them to whole tables.
"""
