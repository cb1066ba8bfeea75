"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
:mod:`clutchspark.llm.queries` applies them to the corpus tables of a folder.
"""
