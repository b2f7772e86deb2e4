"""Operators for preparing text corpora and embeddings at scale.

Token counts, near-duplicate search, source mixing, top-k search, language
identification, language-model scores, sharding, subword encoding, toxicity,
repeated passages, shared conversation beginnings and whitening.
Each operator is one module with a function from DataFrames to a DataFrame;
``jobs`` applies them to whole tables with production settings.
"""
