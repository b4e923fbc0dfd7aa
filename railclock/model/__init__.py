"""A decision tree that predicts, before departure, the probability of a late arrival."""
