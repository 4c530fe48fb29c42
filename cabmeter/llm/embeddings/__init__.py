"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

``cells`` stores the tree's upper levels as DataFrames and traverses them with joins. ``cover_tree`` continues the
traversal below each cell within a single task. ``duplicates`` combines the two stages.
"""
