"""Models trained on the contract register. Each model is persisted and then reloaded for scoring."""
