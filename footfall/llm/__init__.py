"""Text corpus preprocessing for language model training.

This package has additional dependencies and is not imported by the rest of the library.
"""
