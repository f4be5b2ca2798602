"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Unless documented otherwise, operators preserve
all input rows and columns, and their output columns overwrite existing columns with the same name.
"""
