"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator that takes and returns DataFrames:

- ``quality``: keep or reject documents with a regularised quadratic discriminant
- ``vector_search``: exact top-k inner products over length buckets
- ``personal_data``: find personal data and the terms that give it away
- ``secret_scan``: find credentials by pattern and by character statistics
- ``exact_dedup``: one document of each set of equal texts
- ``near_dedup``: groups of texts whose SimHash fingerprints almost agree
- ``language_model``: cross-entropy difference between a target and the corpus
- ``mixing``: sample sources up or down to target weights
- ``byte_pairs``: byte-level BPE encoding and decoding
- ``url_rules``: allow and block rules for web pages
- ``shared_passages``: remove passages that an earlier document already has
- ``lexical_search``: exact ranked search for words over documents grouped by length
- ``periodic_runs``: find text that repeats with a fixed period and cut it to one

``jobs`` applies them to the tables of a corpus folder.
"""
