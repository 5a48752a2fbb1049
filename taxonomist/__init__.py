"""taxonomist: sort a news corpus into a two-level topic taxonomy on Spark.

The package is a set of plain DataFrame-to-DataFrame functions:

* ``sources``   read and write articles (JSON lines, lenient XML, answer keys)
                and the stored artefacts (vocabulary, class counts, models,
                predictions, count reports).
* ``functions`` column expressions and the few per-row helpers
                (code normalisation, tokenisation, lexicon segmentation,
                JSON-line validation, exact ratio keys).
* ``operators`` corpus documents, class counts, postings, PMI-based feature
                selection, vectors, SVM training and hierarchical scoring.
* ``plans``     the end-to-end jobs and one function per registered query.
* ``streaming`` the feed ingest and the streaming classifier.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
