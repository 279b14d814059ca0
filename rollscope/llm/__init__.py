"""Jobs that prepare large text corpora, web pages and embeddings for model training."""
