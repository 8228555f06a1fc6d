"""Operations on documents, vectors and pages for preparing training corpora."""
