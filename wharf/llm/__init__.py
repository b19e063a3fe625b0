"""Preparing text corpora for language-model training.

Every module holds one operator on whole tables of documents or web pages.  Rows are
processed in Arrow batches inside Spark tasks; whatever must be known about the whole
corpus (host rates, word counts, groups of copies) is aggregated with Spark first.
"""
