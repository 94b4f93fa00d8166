"""Operations for preparing text corpora: sharding, tokenising, filtering, deduplication, archives."""
