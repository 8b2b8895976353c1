"""LLM training data preparation: deduplication, filtering, web archives, chat data and tokenisation."""
