"""Text and vector operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames;
``stowage.llm.jobs`` applies them to whole tables.
"""
