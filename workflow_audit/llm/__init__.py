"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Input documents have an integer ``doc_id`` and a ``text`` column. Other columns, regardless of name, are ignored or
passed through. Invalid UTF-8 bytes are decoded as U+FFFD. Python workers process text in batches of a few megabytes,
or a single document if it is larger.
"""
