"""Operations for preparing text corpora: archives, filters, deduplication, mixing and packing."""
