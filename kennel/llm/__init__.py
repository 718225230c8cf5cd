"""Preparing text corpora for language-model training: filters, near-duplicate search, mixing,
sharding and token files, each as a Spark job over a table of documents."""
