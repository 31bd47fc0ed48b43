"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

| Module | Purpose |
| --- | --- |
| `warc` | writes, normalises, indexes and reads WARC files |
| `url_filters` | allows or blocks pages by site and URL pattern rules |
| `html` | extracts the main text of web pages |
| `quality` | trains a quality classifier on labelled documents |
| `simhash` | clusters near-duplicate documents |
| `embeddings` | clusters near-duplicate embeddings |
| `substrings` | finds and removes duplicate spans |
| `decontamination` | detects benchmark contamination in documents |
| `token_counts` | counts tokens per document |
| `pieces` | encodes and decodes text with a SentencePiece model |
"""
