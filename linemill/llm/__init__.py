"""Operators for preparing language-model training text.

They work on a table of documents (``doc_id``, ``text`` and any further
columns). ``jobs`` holds one function of ``(spark, folder)`` per operator that
applies it to the whole ``documents`` table of a folder.
"""
