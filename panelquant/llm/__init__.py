"""Operators that prepare text corpora for language-model training.

Near-duplicate search, line dedup, language identification, URL filtering,
benchmark decontamination, licence notices, token counts, packing and
language-model scoring. Every operator takes and returns DataFrames;
``panelquant.llm.queries`` applies them to a folder of corpus tables.
"""
