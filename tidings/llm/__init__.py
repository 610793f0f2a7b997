"""Text-corpus jobs for language-model training data: web-archive derivatives,
deduplication, quality and language checks, decontamination, tokenizing,
licence notices and chat formatting."""
