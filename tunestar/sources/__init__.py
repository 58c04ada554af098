"""Reading the store's tables and parsing landed CSV text."""
