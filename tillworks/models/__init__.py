"""Models trained on the shop's data, each with an evaluation metric."""
