"""Operations on text corpora for language-model training data: cleaning,
scoring, deduplication, formatting and packing, each over whole tables."""
