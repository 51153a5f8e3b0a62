"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Relations between sets are used to avoid redundant comparisons, following Wang, Qin, Lin, Zhang and
Chang, "Leveraging set relations in exact set similarity join" (2017):

- `shingles` converts texts to shingle sets, and `join` prunes sets that cannot have a match.
- `families` delta-encodes each remaining set against a highly similar leader, and derives its
  overlaps from the leader's.
- `twins` uses one representative for sets that differ only in shingles unique to each set.
- `crowds` connects many similar families through a few hubs when only the clusters are needed.
- `index` generates candidate family pairs, using a positional filter to skip posting list blocks.
"""
