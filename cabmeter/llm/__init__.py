"""Prepare text corpora for language model training.

- Filtering: ``quality``, ``language``, ``decontamination`` and ``katz``.
- Near-duplicate detection: ``simhash`` and ``embeddings``.
- Output: ``chat``, ``packing``, ``sharding`` and ``token_files``.
- ``queries`` applies these to the tables in a data directory, and ``support`` holds shared utilities.

Document operators read the columns ``doc_id`` and ``text``. Unless documented otherwise, null text is treated as
empty, null and duplicate ids are passed through, other columns are ignored regardless of their names, and empty
input produces an empty result.
"""
