"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization."""
