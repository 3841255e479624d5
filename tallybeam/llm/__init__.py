"""Text corpus preprocessing for language model training.

Cleaning:    ``secret_scan``, ``toxicity``, ``language``, ``line_dedup``, ``near_duplicates``, ``simhash``
Search:      ``lexical_search``, ``top_k``, ``nearest``, ``whitening``
Assembly:    ``mixing``, ``bpe``, ``token_files``

The operators take DataFrames of documents (``doc_id``, ``text``) or vectors (``vec_id``, ``embedding``).
Operators that add columns overwrite any input columns with the same names and pass all other columns
through unchanged. ``queries`` applies each operator to the tables in a directory.
"""
