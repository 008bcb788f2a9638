"""Models trained on links, titles and human-assigned labels."""
