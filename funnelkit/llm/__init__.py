"""Text operators that prepare documents for language-model training."""
