"""Preparing text corpora for language-model training: cleaning, de-duplication,
scoring, tokenization and archive output, each as a Spark job over whole tables."""
