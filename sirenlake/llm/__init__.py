"""Text corpus preparation for language model training.

======================  ==================================================================
``quality``             quality scores from an additive model with pairwise interactions
``toxicity``            toxicity scores and evidence from the nearest labelled examples
``language_model``      log probabilities from a causal self-attention model
``near_duplicates``     exact Jaccard clusters of word shingles via a grouped prefix join
``nearest``             nearest-neighbour search using int8 tiles with error bounds
``vector_duplicates``   near-duplicate vector detection using NN-descent
``mixing``              source mixing to target weights using weighted fair queueing
``byte_bpe``            byte-level BPE encoding and decoding using sentencepiece
``token_files``         token ids in variable-length binary shards
``warc``, ``fixity``    web archives and Merkle tree audits of their replicas
======================  ==================================================================

``queries`` runs each on a directory of tables. Nothing else in the library imports this package.
"""
