"""Operators that prepare text, chat logs, web pages and embeddings for language-model training."""
