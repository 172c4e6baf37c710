"""A small gated network with a learned embedding per person, for classification or regression."""
