"""The end-to-end jobs: build the feature space, train, label the test set,
classify, evaluate, and the corpus reports.

Each job takes DataFrames and output folders; every output is replaced on a
rerun. Jobs communicate only through what they store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.segment import Segmenter, make_segmenter
from taxonomist.functions.lookup import json_literal
from taxonomist.functions.text import normalize_code, parent_code, tokenize_title_content
from taxonomist.operators import corpus as corpus_ops
from taxonomist.operators import new_words, scoring, selection, similarity, terms, topics, vectors
from taxonomist.operators.taxonomy import taxonomy_from_class_codes
from taxonomist.plans.corpus import CorpusModel
from taxonomist.plans.segmented import article_terms, grown_corpus
from taxonomist.sources import answer_key, artifacts, jsonl, xml
from taxonomist.sources.tables import ARTICLE_SCHEMA
from taxonomist.session import materialize


VOCABULARY_SETTINGS = ("min_df int, top_n int, n_words bigint, n_empty bigint, tp bigint, fp bigint, fn bigint, "
                       "f1 double, best boolean")


@dataclass(frozen=True)
class SpacePaths:
    """Where job one stores its outputs."""

    root: str

    @property
    def class_counts_text(self) -> str:
        return f"{self.root}/class_counts_text"

    @property
    def class_counts_table(self) -> str:
        return f"{self.root}/class_counts"

    @property
    def vocabulary_text(self) -> str:
        return f"{self.root}/vocabulary_text"

    @property
    def vocabulary_table(self) -> str:
        return f"{self.root}/vocabulary"

    @property
    def terms(self) -> str:
        return f"{self.root}/terms"


def generate_space_job(spark: SparkSession, articles: DataFrame, lexicon: DataFrame,
                       stop_words: DataFrame, out_dir: str, min_df: int = terms.MIN_DF,
                       top_n: int = selection.TOP_N, terms_dir: str | None = None) -> DataFrame:
    """Job one: count classes and select the vocabulary; store both.

    The segmented articles are stored too, in ``terms_dir`` or beside the rest,
    for job two and for later runs (see ``plans.segmented``).
    Returns the stored vocabulary table (idx, word, df, idf, score).
    """
    paths = SpacePaths(out_dir)
    rows = article_terms(spark, articles, lexicon, stop_words, terms_dir or paths.terms)
    model = CorpusModel(rows, min_df=min_df, top_n=top_n)
    artifacts.write_class_counts(model.classes, paths.class_counts_text, paths.class_counts_table)
    artifacts.write_vocabulary(model.vocabulary, paths.vocabulary_text, paths.vocabulary_table)
    model.release()
    return spark.read.parquet(paths.vocabulary_table)


def train_model_job(spark: SparkSession, articles: DataFrame, lexicon: DataFrame,
                    stop_words: DataFrame, space_dir: str, models_dir: str,
                    terms_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Job two: vectorise with the stored vocabulary, train every model, store them.

    Articles that job one has segmented are read from its stored terms.
    Returns (stored models, taxonomy nodes left without a model).
    """
    paths = SpacePaths(space_dir)
    classes = spark.read.parquet(paths.class_counts_table)
    vocab = spark.read.parquet(paths.vocabulary_table)
    rows = article_terms(spark, articles, lexicon, stop_words, terms_dir or paths.terms)
    model = CorpusModel(rows, vocabulary=vocab, classes=classes)
    artifacts.save_models(model.models, models_dir)
    model.release()
    models, missing = artifacts.load_models(spark, models_dir, taxonomy_from_class_codes(classes))
    return models, artifacts.report_missing_models(missing, f"{models_dir}_missing")


def holdout_evaluation(spark: SparkSession, articles: DataFrame, lexicon: DataFrame,
                       stop_words: DataFrame, parts: int = 5) -> DataFrame:
    """Per-leaf precision, recall and F1 on articles that took no part in training.

    One part in ``parts`` of the ids, by CRC-32, is held out. Vocabulary,
    taxonomy and models come from the other rows alone; all validly labelled
    held-out documents are tested. A null id is never held out.
    """
    rows = materialize(corpus_ops.term_rows(articles, make_segmenter(spark, lexicon, stop_words)))
    held_out = F.coalesce(F.crc32("id") % parts == 0, F.lit(False))
    trained, tested = CorpusModel(rows.where(~held_out)), rows.where(held_out)
    docs = corpus_ops.corpus_documents(tested).where("valid")
    vectorised = vectors.binary_vectors(docs, terms.row_words(tested), trained.vocabulary, trained.vocabulary_size)
    return scoring.evaluate(scoring.classify_documents(docs, vectorised, trained.models))


def choose_vocabulary_settings(spark: SparkSession, articles: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
                               min_dfs: tuple[int, ...] = (2, 20), top_ns: tuple[int, ...] = (500, 1000, 2000, 4000)) -> DataFrame:
    """Accuracy on validation articles for each combination of minimum document frequency and vocabulary size.

    Ids are dealt into fifths by CRC-32: the first stays unused, so that
    ``holdout_evaluation`` remains a fair test of the choice, the second
    validates and the others train. Words are counted and ranked once; every
    vocabulary is a cut of that ranking. A null id trains.
    """
    rows = materialize(corpus_ops.term_rows(articles, make_segmenter(spark, lexicon, stop_words)))
    fifth = F.coalesce(F.crc32("id") % 5, F.lit(2))
    trained, tested = CorpusModel(rows.where(fifth >= 2), min_df=min(min_dfs)), rows.where(fifth == 1)
    ranking = materialize(trained.best)
    docs = materialize(corpus_ops.corpus_documents(tested).where("valid"))
    n_docs = docs.count()
    out = []
    for min_df in min_dfs:
        for top_n in top_ns:
            vocabulary = materialize(selection.build_vocabulary(ranking.where(F.col("df") >= min_df), trained.n, top_n))
            model = CorpusModel(trained.rows, vocabulary=vocabulary, classes=trained.classes)
            n_words = vocabulary.count()
            tp, fp, fn, n_empty = 0, 0, n_docs, n_docs  # an empty vocabulary predicts nothing
            if n_words and n_docs:
                vectorised = materialize(vectors.binary_vectors(docs, terms.row_words(tested), vocabulary, model.vocabulary_size))
                labels = materialize(scoring.classify_documents(docs, vectorised, model.models))
                tp, fp, fn = scoring.evaluate(labels).agg(F.sum("tp"), F.sum("fp"), F.sum("fn")).first()
                n_empty = n_docs - vectorised.where(F.size("indices") > 0).count()
            model.release()
            f1 = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else None
            out.append((min_df, top_n, n_words, n_empty, tp, fp, fn, f1))
    best = min(out, key=lambda r: (1.0 if r[7] is None else -r[7], r[1], r[0]))
    return spark.createDataFrame([(*r, r is best) for r in out], VOCABULARY_SETTINGS)


def vocabulary_literals(vocabulary: DataFrame):
    """(words, word -> idx map) of a vocabulary as constants (it has at most k words)."""
    rows = vocabulary.select("word", "idx").collect()
    words = json_literal([r.word for r in rows], "array<string>")
    lookup = json_literal({r.word: int(r.idx) for r in rows}, "map<string,int>")
    return words, lookup


def document_indices(terms_col: Column, words: Column, lookup: Column) -> Column:
    """Per-row 0/1 vector of a term array: ascending vocabulary indices.

    A per-row expression over constants; no shuffle, so it also serves streams.
    """
    present = F.array_intersect(terms_col, words)
    return F.array_sort(F.transform(present, lambda w: F.element_at(lookup, w)))


def vectorised_articles(articles: DataFrame, segmenter: Segmenter, vocabulary: DataFrame) -> DataFrame:
    """``articles`` with ``_indices``: the vocabulary words of each row."""
    words, lookup = vocabulary_literals(vocabulary)
    return (segmenter.add_terms(articles, None, out="_terms")
            .withColumn("_indices", document_indices(F.col("_terms"), words, lookup)))


def classify_articles(articles: DataFrame, segmenter: Segmenter, vocabulary: DataFrame,
                      models: DataFrame) -> DataFrame:
    """Each article row is one document: id, category and predicted leaves."""
    ready = scoring.predict(vectorised_articles(articles, segmenter, vocabulary), "_indices", models)
    return ready.select("id", normalize_code(F.col("ccnc_cat")).alias("category"), "predicted")


def label_test_set_job(spark: SparkSession, testset_chunks: DataFrame, answer_lines: DataFrame,
                       out_dir: str) -> DataFrame:
    """Attach answer codes to the XML test set and write JSON lines and XML.

    Returns the labelled rows read back from the JSON lines.
    """
    tests = xml.read_unlabelled_xml(testset_chunks)
    labelled = answer_key.attach_labels(tests, answer_key.read_answer_key(answer_lines))
    jsonl.write_jsonl(labelled, f"{out_dir}/jsonl")
    xml.write_xml(labelled, f"{out_dir}/xml")
    return jsonl.read_jsonl_files(spark, f"{out_dir}/jsonl")


def classify_job(spark: SparkSession, test_articles: DataFrame, lexicon: DataFrame,
                 stop_words: DataFrame, space_dir: str, models_dir: str,
                 out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Job three: classify labelled test articles with the stored models.

    Returns (predictions as stored, taxonomy nodes without a model).
    """
    paths = SpacePaths(space_dir)
    vocab = spark.read.parquet(paths.vocabulary_table)
    classes = spark.read.parquet(paths.class_counts_table)
    models, missing = artifacts.load_models(spark, models_dir, taxonomy_from_class_codes(classes))
    segmenter = make_segmenter(spark, lexicon, stop_words)
    predictions = classify_articles(test_articles, segmenter, vocab, models)
    predictions.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    artifacts.write_predictions(stored, f"{out_dir}/predictions_text")
    return stored, artifacts.report_missing_models(missing, f"{out_dir}/missing_models")


def missed_label_report(spark: SparkSession, test_articles: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
                        space_dir: str, models_dir: str) -> DataFrame:
    """Per leaf, at which step of the classification labelled test articles lose their true label."""
    vocabulary = spark.read.parquet(SpacePaths(space_dir).vocabulary_table)
    rows = vectorised_articles(test_articles, make_segmenter(spark, lexicon, stop_words), vocabulary)
    rows = rows.select(normalize_code(F.col("ccnc_cat")).alias("category"), F.col("_indices").alias("indices"))
    return scoring.missed_labels(scoring.with_accepted(rows, "indices", spark.read.parquet(models_dir)))


def feed_accuracy_by_day(feed_articles: DataFrame, segmenter: Segmenter, vocabulary: DataFrame, models: DataFrame) -> DataFrame:
    """How well vocabulary and models fit the ingested feed, per UTC day of each article's first arrival."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_received_at") / 86_400).cast("int"))
    rows = vectorised_articles(feed_articles, segmenter, vocabulary).select(
        day.alias("day"), normalize_code(F.col("ccnc_cat")).alias("category"), F.col("_indices").alias("indices"))
    return scoring.accuracy_by_day(scoring.predict(rows, "indices", models))


def retrain_with_feed(spark: SparkSession, articles: DataFrame, feed_articles: DataFrame, lexicon: DataFrame,
                      stop_words: DataFrame, test_articles: DataFrame, space_dir: str, models_dir: str,
                      out_dir: str) -> DataFrame:
    """Train a second set of models on the corpus grown by the feed, and compare both on labelled test articles.

    The grown corpus, its class counts and vocabulary and the new models are
    stored under ``out_dir``; the set in use (``space_dir``, ``models_dir``) is
    only read. Articles segmented for the set in use are not segmented again.
    """
    grown_corpus(articles, feed_articles).write.mode("overwrite").parquet(f"{out_dir}/corpus")
    corpus = spark.read.schema(ARTICLE_SCHEMA).parquet(f"{out_dir}/corpus")
    new_space, new_models, stored_terms = f"{out_dir}/space", f"{out_dir}/models", SpacePaths(space_dir).terms
    generate_space_job(spark, corpus, lexicon, stop_words, new_space, terms_dir=stored_terms)
    train_model_job(spark, corpus, lexicon, stop_words, new_space, new_models, terms_dir=stored_terms)
    old, new = (scoring.evaluate(classify_job(spark, test_articles, lexicon, stop_words, space, models, f"{out_dir}/{name}")[0])
                for name, space, models in (("classified_old", space_dir, models_dir), ("classified_new", new_space, new_models)))
    return scoring.compare_evaluations(old, new)


def related_articles(feed_articles: DataFrame, segmenter: Segmenter, corpus: CorpusModel) -> DataFrame:
    """The ten most similar documents of ``corpus`` for every feed article, by cosine of tf-idf weights over all words."""
    idf = materialize(terms.term_idf(corpus.document_frequency, corpus.n))
    words = segmenter.add_terms(feed_articles, None).select("file_name", "line_no", F.explode("terms").alias("word"))
    tf = words.groupBy("file_name", "line_no", "word").agg(F.count(F.lit(1)).alias("tf"))
    rows = corpus.rows.repartition("id", "category")  # a document's words stay together when they are counted and gathered
    return similarity.related_documents(similarity.unit_vectors(tf, idf, "file_name", "line_no"),
                                        similarity.unit_vectors(terms.term_frequency(rows), idf, "id", "category"))


def unlabelled_topics(feed_articles: DataFrame, segmenter: Segmenter, corpus: CorpusModel, out_dir: str) -> DataFrame:
    """The feed articles that no model labels, grouped into at most 20 topics.

    ``out_dir/topics`` gets each topic's number of articles and ten heaviest
    words. Articles without any weighted word have no topic.
    """
    rows = scoring.predict(vectorised_articles(feed_articles, segmenter, corpus.vocabulary), "_indices", corpus.models)
    missed = materialize(rows.where(F.size("predicted") == 0).select(F.struct("file_name", "line_no").alias("key"), "_terms"))
    tf = missed.select("key", F.explode("_terms").alias("word")).groupBy("key", "word").agg(F.count(F.lit(1)).alias("tf"))
    weights = similarity.unit_vectors(tf, terms.term_idf(corpus.document_frequency, corpus.n), "key").select("key", F.inline("words"))
    found, report = topics.group_by_topic(weights)
    report.withColumnRenamed("n_texts", "n_articles").write.mode("overwrite").parquet(f"{out_dir}/topics")
    return missed.select("key").join(found, "key", "left").select("key.file_name", "key.line_no", "topic", "similarity")


def discover_words(articles: DataFrame, lexicon: DataFrame, out_dir: str) -> DataFrame:
    """Words found in the articles' text alone; stores them and the lexicon extended by the new ones."""
    new_words.discover_words(articles, lexicon).write.mode("overwrite").parquet(f"{out_dir}/words")
    words = articles.sparkSession.read.parquet(f"{out_dir}/words")
    new_words.extended_lexicon(lexicon, words).write.mode("overwrite").parquet(f"{out_dir}/lexicon")
    return words


def xml_documents(chunks: DataFrame) -> DataFrame:
    """Articles of an XML corpus, each its own document with category and parent."""
    arts = xml.read_news_xml(chunks)
    return arts.select("*", F.col("ccnc_cat").alias("category"),
                       parent_code(F.col("ccnc_cat")).alias("parent"))


def corpus_statistics_job(chunks: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Documents per parent and per leaf code of an XML corpus (no validity filter)."""
    docs = xml_documents(chunks)
    stats = (docs.select(F.explode(F.array(
        F.struct(F.lit("parent").alias("level"), F.col("parent").alias("code")),
        F.struct(F.lit("leaf").alias("level"), F.col("category").alias("code")))).alias("s"))
        .groupBy("s.level", "s.code").agg(F.count(F.lit(1)).alias("n_docs")))
    if out_dir:
        stored = materialize(stats)
        for level in ("parent", "leaf"):
            artifacts.write_report(
                stored.where(F.col("level") == level).select(
                    F.concat(F.col("code"), F.lit(","), F.col("n_docs").cast("string")).alias("line")),
                f"{out_dir}/{level}")
        return stored
    return stats


def term_space_job(chunks: DataFrame, stop_words: DataFrame, out_dir: str | None = None,
                   min_df: int = 3) -> DataFrame:
    """Frequent non-stop words of an XML corpus with document and occurrence counts."""
    docs = xml_documents(chunks).select(
        tokenize_title_content(F.col("title"), F.col("content")).alias("tokens"))
    space = terms.term_space(docs, stop_words).where(F.col("df") >= min_df)
    if out_dir:
        space = materialize(space)
        artifacts.write_report(
            space.select(F.concat(F.col("word"), F.lit("\t"), F.col("df").cast("string")).alias("line")),
            out_dir)
    return space


def answer_key_statistics_job(answer_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    dist = answer_key.answer_key_distribution(answer_lines)
    if out_dir:
        dist = materialize(dist)
        artifacts.write_report(dist.select(F.concat(
            F.col("parent"), F.lit("_"), F.col("child"), F.lit(","),
            F.col("n_lines").cast("string")).alias("line")), out_dir)
    return dist


def xml_corpus_model(spark: SparkSession, chunks: DataFrame, lexicon: DataFrame,
                     stop_words: DataFrame, **kw) -> CorpusModel:
    """The XML corpus as a corpus model: every article is its own document."""
    segmenter = make_segmenter(spark, lexicon, stop_words)
    rows = corpus_ops.xml_term_rows(xml.read_news_xml(chunks), segmenter)
    return CorpusModel(materialize(rows), **kw)


def local_feature_selection_job(spark: SparkSession, chunks: DataFrame, lexicon: DataFrame,
                                stop_words: DataFrame, k: int = selection.TOP_N) -> DataFrame:
    """Best k (word, class) pairs of the XML corpus by ancestor-counted PMI."""
    model = xml_corpus_model(spark, chunks, lexicon, stop_words)
    return selection.top_term_class_pairs(model.word_counts, model.classes, model.n, k)


def build_vocabulary_from_xml(spark: SparkSession, chunks: DataFrame, lexicon: DataFrame,
                              stop_words: DataFrame) -> DataFrame:
    return xml_corpus_model(spark, chunks, lexicon, stop_words).vocabulary

