"""An n-gram language model with Katz backoff (Katz, 1987), trained on all n-grams in a corpus.

``smoothing`` defines the formulas, ``model`` fits and stores the tables, and ``scoring`` applies them. ``words``
encodes text as integer ids, ``ngrams`` extracts the n-grams, and ``bundles`` packs many into each row for shuffling.
"""
