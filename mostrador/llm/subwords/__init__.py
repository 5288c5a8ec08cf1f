"""Operations on the lattice of all segmentations of a text under an existing SentencePiece vocabulary."""
