"""Operators that prepare text corpora, vectors, URLs and chats for model training."""
