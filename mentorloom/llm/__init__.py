"""Operations of a language-model training-data pipeline: scoring, filtering,
deduplication, decontamination, packing and storage of documents."""
