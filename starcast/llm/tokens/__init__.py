"""Binary token id files for training, bit-packed to the minimum width the vocabulary needs."""
