"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface; ``queries`` applies them to the
tables of a data folder.  Nothing else in the package imports this subpackage.
"""
