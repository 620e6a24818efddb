"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames; `issuesift.llm.jobs` applies them
to the tables of a folder.  Nothing else in the library imports this package.
"""
