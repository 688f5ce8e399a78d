"""Preparing text collections for language-model training.

Each module holds one operator over a table of documents, pages, vectors or chats, and mostly a thin
query that applies it to a tables folder:

- ``quality_classifier``: quality scores learnt from positive and unlabelled texts;
- ``rule_ledger``: quality rules stored as failure bits, judged by versioned policies;
- ``simhash``: near-duplicate groups from 64-bit text fingerprints;
- ``decontaminate``: benchmark passages found in the documents;
- ``curriculum``: mixing sources to target weights over the course of training;
- ``url_filter``: URL rules held in a cascade of Bloom filters;
- ``toxicity``: toxic passages and calibrated document scores;
- ``warc``: web archives and their merged capture history;
- ``language_model``: text probabilities from a small self-attention model;
- ``token_counts``: token counts under a given tokenizer;
- ``centroids``: clusters of embedding vectors by exact distances;
- ``neighbours``: nearest embedding vectors, searched in learned partitions;
- ``conversations``: the fewest edits that bring a chat's turns in order.
"""
