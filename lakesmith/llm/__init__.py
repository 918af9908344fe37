"""Training-data preparation: operators over text documents, web pages and embeddings."""
