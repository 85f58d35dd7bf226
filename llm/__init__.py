"""Operators for preparing language-model training text with Spark.

Filtering, near-copy grouping, decontamination, personal data, secrets,
licences, toxicity, language-model scores, chat formatting and tokenization.
Each operator takes and returns DataFrames; ``llm.queries`` applies them to
whole tables.
"""
