"""Training-data operators: deduplication, privacy, packing, tokens, extraction.

Every operator takes a DataFrame of texts and returns a DataFrame.  Nothing
outside this subpackage imports it.
"""
