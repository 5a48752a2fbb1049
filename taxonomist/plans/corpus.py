"""One labelled corpus and everything derived from it, computed lazily once.

The segmentation of the distinct article rows is the expensive step; it is
checkpointed into the shared checkpoint folder so every later count (class
counts, postings, vectors, training) starts from stored terms instead of
re-running the segmenter, and lost executors recompute nothing before it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.segment import Segmenter, make_segmenter
from taxonomist.operators import corpus as corpus_ops
from taxonomist.operators import selection, taxonomy, terms, vectors
from taxonomist.operators.svm import train_hierarchy
from taxonomist.session import materialize


class CorpusModel:
    """Documents, counts, vocabulary, vectors and models of one corpus.

    ``rows`` must have id, category, parent and terms; rows sharing
    (id, category) form one document.
    """

    def __init__(self, rows: DataFrame, min_df: int = terms.MIN_DF, top_n: int = selection.TOP_N,
                 vocabulary: DataFrame | None = None, classes: DataFrame | None = None):
        self.rows = rows
        self.min_df = min_df
        self.top_n = top_n
        self._vocabulary = vocabulary
        self._classes = classes

    @classmethod
    def from_articles(cls, articles: DataFrame, segmenter: Segmenter, **kw) -> "CorpusModel":
        return cls(materialize(corpus_ops.term_rows(articles, segmenter)), **kw)

    @classmethod
    def from_tables(cls, spark: SparkSession, articles: DataFrame, lexicon: DataFrame,
                    stop_words: DataFrame, **kw) -> "CorpusModel":
        return cls.from_articles(articles, make_segmenter(spark, lexicon, stop_words), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @cached_property
    def documents(self) -> DataFrame:
        return corpus_ops.corpus_documents(self.rows).persist()

    @cached_property
    def n_docs(self) -> int:
        return self.documents.count()

    @property
    def n(self) -> Column:
        return F.lit(self.n_docs).cast("long")

    @cached_property
    def classes(self) -> DataFrame:
        if self._classes is not None:
            return self._classes
        return corpus_ops.class_counts(self.documents).persist()

    @property
    def row_words(self) -> DataFrame:
        return terms.row_words(self.rows)

    @cached_property
    def postings(self) -> DataFrame:
        return terms.distinct_postings(self.rows, self.documents.where("n_rows > 1"))

    @cached_property
    def word_counts(self) -> DataFrame:
        return terms.word_category_counts(self.postings).persist()

    @cached_property
    def document_frequency(self) -> DataFrame:
        return self.word_counts.groupBy("word").agg(F.sum("a").cast("long").alias("df"))

    @cached_property
    def term_frequency(self) -> DataFrame:
        return terms.term_frequency(self.rows)

    @property
    def vocabulary_frequency(self) -> DataFrame:
        """Term frequency of vocabulary words only."""
        return terms.term_frequency(self.rows, self.vocabulary)

    @cached_property
    def best(self) -> DataFrame:
        return selection.best_ratio(self.word_counts, self.classes, self.n, self.min_df)

    @cached_property
    def vocabulary(self) -> DataFrame:
        if self._vocabulary is not None:
            return self._vocabulary
        return selection.build_vocabulary(self.best, self.n, self.top_n).persist()

    @cached_property
    def vocabulary_size(self) -> int:
        """Vector length: the largest index plus one."""
        top = self.vocabulary.agg(F.max("idx")).first()[0]
        return 0 if top is None else int(top) + 1

    @cached_property
    def taxonomy(self) -> DataFrame:
        if self._classes is not None:
            return taxonomy.taxonomy_from_class_codes(self._classes).persist()
        return taxonomy.build_taxonomy(self.documents).persist()

    @cached_property
    def binary_vectors(self) -> DataFrame:
        return vectors.binary_vectors(self.documents, self.row_words, self.vocabulary, self.vocabulary_size)

    def release(self) -> None:
        """Drop the cached tables of this corpus once its outputs are stored."""
        for name in ("documents", "classes", "word_counts", "vocabulary", "taxonomy"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    @cached_property
    def models(self) -> DataFrame:
        return train_hierarchy(self.binary_vectors, self.taxonomy, self.vocabulary_size)
