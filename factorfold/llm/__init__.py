"""Preparing text corpora for language-model training: operators and the jobs that apply them."""
