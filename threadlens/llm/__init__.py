"""Preparing text for language-model training: language, toxicity, copies, near copies,
mixing, tokens, scoring, page text and personal data. The rest of the library does not
depend on this package."""
