"""Models trained on lake data to repair, score and match records."""
