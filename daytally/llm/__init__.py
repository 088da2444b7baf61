"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

``queries`` applies each operator to a directory of tables. Operators that add columns overwrite any with the same
name and preserve the rest. Fitting and applying a model are separate functions, so fitted models can be reused.
"""
