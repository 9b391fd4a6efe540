"""Operators that prepare text corpora and vectors for model training.

Each module holds one operator; ``text_arrays`` and ``components`` are shared.
Nothing else in the library imports this subpackage.
"""
