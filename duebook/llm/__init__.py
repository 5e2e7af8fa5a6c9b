"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents and adds columns to it. Unrecognized columns pass
through, and existing columns with the same name as an output column are overwritten. Null text is
treated as empty. Nothing else in Duebook imports this package.
"""
