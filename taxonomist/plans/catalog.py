"""Every query of the library as a function of (spark, tables_dir).

``tables_dir`` holds the input tables as ``<name>.parquet``: articles,
lexicon, stop_words, feed_lines, xml_corpus, testset_xml, answer_lines and
embeddings. Jobs that store outputs write under a fresh folder inside the
session's checkpoint folder (``spark.checkpoint.dir``) and return what they
read back, so each result is also a check of the stored form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.segment import make_segmenter
from taxonomist.functions.text import normalize_code, tokenize_title_content
from taxonomist.operators import approx, corpus, scoring, selection, similarity, taxonomy, terms, vectors
from taxonomist.operators.svm import train_dense_one_vs_rest
from taxonomist.plans import jobs, segmented
from taxonomist.plans.corpus import CorpusModel
from taxonomist.session import work_dir
from taxonomist.sources import answer_key, artifacts, jsonl, xml
from taxonomist.sources.tables import FEED_SCHEMA, read_articles, read_table, stream_table
from taxonomist.streaming import feed as feed_stream


def _tables(spark: SparkSession, d: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, d, n) for n in names]


def _model(spark: SparkSession, d: str, **kw) -> CorpusModel:
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    return CorpusModel.from_tables(spark, read_articles(spark, d), lexicon, stops, **kw)


def _codes(spark: SparkSession, d: str) -> DataFrame:
    return corpus.document_codes(read_articles(spark, d))


# --- text -------------------------------------------------------------------------

def tokenize_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Lexicon-free tokens of each distinct article row: single Han characters, runs of other letters and digits."""
    rows = corpus.distinct_rows(read_articles(spark, d))
    return rows.select("id", "ccnc_cat",
                       tokenize_title_content(F.col("title"), F.col("content")).alias("tokens"))


def segment_with_lexicon(spark: SparkSession, d: str) -> DataFrame:
    """Title and content tokens of each distinct article row, Han runs cut by longest lexicon match."""
    (lexicon,) = _tables(spark, d, "lexicon")
    seg = make_segmenter(spark, lexicon, None)
    rows = seg.add_terms(corpus.distinct_rows(read_articles(spark, d)), "row_key", out=None,
                         drop_stop_words=False)
    return rows.select("id", "ccnc_cat", "title_tokens", "content_tokens")


def remove_stop_words(spark: SparkSession, d: str) -> DataFrame:
    """Segmented title-then-content tokens of each distinct article row, exact stop words removed."""
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    seg = make_segmenter(spark, lexicon, stops)
    rows = seg.add_terms(corpus.distinct_rows(read_articles(spark, d)), "row_key", out="tokens")
    return rows.select("id", "ccnc_cat", "tokens")


# --- corpus -------------------------------------------------------------------------

def corpus_documents(spark: SparkSession, d: str) -> DataFrame:
    """The training documents: rows merged by id and normalised code, with row and term counts."""
    return _model(spark, d).documents


def normalize_labels(spark: SparkSession, d: str) -> DataFrame:
    """Each article row's code with ASCII dots, and its parent code."""
    return corpus.normalize_labels(read_articles(spark, d))


def invalid_labels(spark: SparkSession, d: str) -> DataFrame:
    """Documents whose code is missing or has no dot (counted in N, in no class)."""
    return corpus.invalid_labels(_codes(spark, d))


def class_counts(spark: SparkSession, d: str) -> DataFrame:
    """Valid documents per leaf code and per parent code."""
    return corpus.class_counts(_codes(spark, d))


def corpus_size(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows, distinct rows, documents, and valid, invalid and empty documents."""
    return corpus.corpus_size(read_articles(spark, d), _model(spark, d).documents)


def parent_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Documents per parent code, without a validity filter."""
    return corpus.parent_distribution(_codes(spark, d))


def leaf_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Documents per full code, without a validity filter."""
    return corpus.leaf_distribution(_codes(spark, d))


def duplicate_articles(spark: SparkSession, d: str) -> DataFrame:
    """Ids found on several article rows, with their distinct rows and codes."""
    return corpus.duplicate_articles(read_articles(spark, d))


# --- postings and term statistics ----------------------------------------------------

def distinct_postings(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct word once per document containing it."""
    return _model(spark, d).postings


def inverted_index(spark: SparkSession, d: str) -> DataFrame:
    """Posting list and document frequency of every word."""
    return terms.inverted_index(_model(spark, d).postings)


def filter_min_df(spark: SparkSession, d: str) -> DataFrame:
    """Words in at least two documents: the feature-selection candidates."""
    return terms.filter_min_df(_model(spark, d).document_frequency)


def term_frequency(spark: SparkSession, d: str) -> DataFrame:
    """Occurrences of each word in each document."""
    return _model(spark, d).term_frequency


def term_space(spark: SparkSession, d: str) -> DataFrame:
    """Corpus-wide document and occurrence counts of non-stop lexicon-free tokens."""
    (stops,) = _tables(spark, d, "stop_words")
    rows = corpus.distinct_rows(read_articles(spark, d))
    docs = rows.select(tokenize_title_content(F.col("title"), F.col("content")).alias("tokens"))
    return terms.term_space(docs, stops)


def term_idf(spark: SparkSession, d: str) -> DataFrame:
    """Inverse document frequency with the quotient truncated before the logarithm."""
    m = _model(spark, d)
    return terms.term_idf(m.document_frequency, m.n)


def term_idf_real_division(spark: SparkSession, d: str) -> DataFrame:
    """Inverse document frequency with real division."""
    m = _model(spark, d)
    return terms.term_idf(m.document_frequency, m.n, real_division=True)


# --- feature selection ------------------------------------------------------------

def term_class_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every candidate word against every class: documents of exactly that code holding it."""
    m = _model(spark, d)
    return selection.term_class_counts(m.word_counts, m.classes)


def term_class_pmi(spark: SparkSession, d: str) -> DataFrame:
    """Smoothed PMI of every candidate word against every class."""
    m = _model(spark, d)
    return selection.term_class_pmi(selection.term_class_counts(m.word_counts, m.classes), m.n)


def term_max_pmi(spark: SparkSession, d: str) -> DataFrame:
    """Each candidate word's best smoothed PMI over all classes."""
    return selection.term_max_pmi(_model(spark, d).best)


def top_terms(spark: SparkSession, d: str) -> DataFrame:
    """The 500 words with the best PMI score."""
    return selection.term_max_pmi(selection.top_terms(_model(spark, d).best))


def assign_feature_index(spark: SparkSession, d: str) -> DataFrame:
    """Every candidate word ranked by best PMI into a gap-free index."""
    return selection.assign_feature_index(_model(spark, d).best)


def build_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """The selected vocabulary: 500 best words, indexed, with df, IDF and score."""
    return _model(spark, d).vocabulary


def vocabulary_by_class(spark: SparkSession, d: str) -> DataFrame:
    """The 20 best words of each class, to inspect what each category model relies on."""
    m = _model(spark, d)
    return selection.vocabulary_by_class(m.word_counts, m.classes, m.n)


def term_ancestor_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every candidate word against every class, a document also counting for its parent."""
    m = _model(spark, d)
    return selection.term_ancestor_counts(m.word_counts, m.classes)


def term_ancestor_pmi(spark: SparkSession, d: str) -> DataFrame:
    """Smoothed PMI of every candidate word and class under ancestor counting."""
    m = _model(spark, d)
    grid = selection.term_ancestor_counts(m.word_counts, m.classes)
    return selection.term_ancestor_pmi(grid, m.n).drop("_p", "_q")


def top_term_class_pairs(spark: SparkSession, d: str) -> DataFrame:
    """The 500 best (word, class) pairs under ancestor counting."""
    m = _model(spark, d)
    return selection.top_term_class_pairs(m.word_counts, m.classes, m.n)


# --- vectors ------------------------------------------------------------------------

def restrict_to_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """Term counts of vocabulary words with their index and IDF."""
    m = _model(spark, d)
    return vectors.restrict_to_vocabulary(m.vocabulary_frequency, m.vocabulary)


def binary_vectors(spark: SparkSession, d: str) -> DataFrame:
    """0/1 vocabulary vectors of documents with terms: the models' input."""
    return _model(spark, d).binary_vectors.select("id", "category", "size", "indices")


def tfidf_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Raw tf*idf vocabulary vectors of every document."""
    m = _model(spark, d)
    return vectors.tfidf_vectors(m.documents, m.vocabulary_frequency, m.vocabulary)


def empty_vector_report(spark: SparkSession, d: str) -> DataFrame:
    """Documents with no terms, or with no vocabulary word."""
    m = _model(spark, d)
    return vectors.empty_vector_report(m.documents, m.row_words, m.vocabulary)


# --- taxonomy and training -------------------------------------------------------------

def build_taxonomy(spark: SparkSession, d: str) -> DataFrame:
    """Leaf codes grouped under their parents."""
    return taxonomy.build_taxonomy(_codes(spark, d))


def build_taxonomy_with_childless(spark: SparkSession, d: str) -> DataFrame:
    """The taxonomy plus parents seen only as bare codes."""
    return taxonomy.build_taxonomy_with_childless(_codes(spark, d))


def filter_subtree(spark: SparkSession, d: str) -> DataFrame:
    """Vectorised documents under each parent: its children's training set."""
    m = _model(spark, d)
    return taxonomy.filter_subtree(m.binary_vectors, m.taxonomy)


def one_vs_rest_labels(spark: SparkSession, d: str) -> DataFrame:
    """The 0/1 label of every training example of every node's model."""
    m = _model(spark, d)
    return taxonomy.one_vs_rest_labels(m.binary_vectors, m.taxonomy)


def training_example_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows and positives of every model's training set."""
    m = _model(spark, d)
    return taxonomy.training_example_counts(m.binary_vectors, m.taxonomy)


def train_linear_svm(spark: SparkSession, d: str) -> DataFrame:
    """One-vs-rest linear SVMs on the dense embedding vectors, one per label."""
    (emb,) = _tables(spark, d, "embeddings")
    return train_dense_one_vs_rest(emb, "embedding", "label")


def train_parent_models(spark: SparkSession, d: str) -> DataFrame:
    """One SVM per parent code, trained on all vectorised documents."""
    return _model(spark, d).models.where(F.col("parent").isNull())


def train_child_models(spark: SparkSession, d: str) -> DataFrame:
    """One SVM per leaf code, trained on its parent's documents."""
    return _model(spark, d).models.where(F.col("parent").isNotNull())


def score_documents(spark: SparkSession, d: str) -> DataFrame:
    """Every model's margin and decision for every vectorised document."""
    m = _model(spark, d)
    return scoring.score_documents(m.binary_vectors, m.models)


def classify_documents(spark: SparkSession, d: str) -> DataFrame:
    """Hierarchically gated leaf labels of every training document."""
    m = _model(spark, d)
    return scoring.classify_documents(m.documents, m.binary_vectors, m.models)


# --- sources ---------------------------------------------------------------------------

def read_news_jsonl(spark: SparkSession, d: str) -> DataFrame:
    """Usable JSON feed lines parsed into the five article fields."""
    return jsonl.read_news_jsonl(read_table(spark, d, "feed_lines"))


def quarantine_bad_json(spark: SparkSession, d: str) -> DataFrame:
    """The feed stored as parsed articles and a quarantine of lines that are not exactly one JSON object."""
    return jsonl.split_feed(read_table(spark, d, "feed_lines"), work_dir(spark, "split_feed"))[1]


def read_news_xml(spark: SparkSession, d: str) -> DataFrame:
    """The labelled XML corpus parsed leniently into articles."""
    return xml.read_news_xml(read_table(spark, d, "xml_corpus")).drop("doc_key")


def read_answer_key(spark: SparkSession, d: str) -> DataFrame:
    """One answer code per test article, later lines correcting earlier ones."""
    return answer_key.read_answer_key(read_table(spark, d, "answer_lines"))


def _labelled_test_set(spark: SparkSession, d: str) -> DataFrame:
    tests = xml.read_unlabelled_xml(read_table(spark, d, "testset_xml"))
    return answer_key.attach_labels(tests, answer_key.read_answer_key(read_table(spark, d, "answer_lines")))


def attach_labels(spark: SparkSession, d: str) -> DataFrame:
    """The XML test articles with their answer codes attached."""
    return _labelled_test_set(spark, d)


def xml_to_jsonl(spark: SparkSession, d: str) -> DataFrame:
    """The XML corpus written as properly escaped JSON lines."""
    arts = xml.read_news_xml(read_table(spark, d, "xml_corpus"))
    return jsonl.xml_to_jsonl(arts, work_dir(spark, "xml_to_jsonl"))


def export_labeled_corpus(spark: SparkSession, d: str) -> DataFrame:
    """The labelled test set written as JSON lines and XML and read back."""
    out = work_dir(spark, "export_labeled_corpus")
    labelled = _labelled_test_set(spark, d)
    jsonl.write_jsonl(labelled, f"{out}/jsonl")
    xml.write_xml(labelled, f"{out}/xml")
    return jsonl.read_jsonl_files(spark, f"{out}/jsonl")


def answer_key_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Answer-key lines per (parent, child), every line counted."""
    return answer_key.answer_key_distribution(read_table(spark, d, "answer_lines"))


def write_count_reports(spark: SparkSession, d: str) -> DataFrame:
    """The headerless code, answer and word count reports, written and read back."""
    out = work_dir(spark, "count_reports")
    leaf = leaf_distribution(spark, d).where(F.col("category").isNotNull()).select(
        F.concat(F.col("category"), F.lit(","), F.col("n_docs").cast("string")).alias("line"))
    ans = answer_key_distribution(spark, d).select(F.concat(
        F.col("parent"), F.lit("_"), F.col("child"), F.lit(","),
        F.col("n_lines").cast("string")).alias("line"))
    term = term_space(spark, d).where(F.col("df") >= 3).select(
        F.concat(F.col("word"), F.lit("\t"), F.col("df").cast("string")).alias("line"))
    parts = []
    for name, lines in (("leaf", leaf), ("answer", ans), ("term", term)):
        artifacts.write_report(lines, f"{out}/{name}")
        parts.append(artifacts.read_lines(spark, f"{out}/{name}").select(
            F.lit(name).alias("report"), "line"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- stored artefacts ------------------------------------------------------------------

def vocabulary_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """The vocabulary written as text lines and loaded back."""
    out = work_dir(spark, "vocabulary")
    artifacts.write_vocabulary(_model(spark, d).vocabulary, f"{out}/text", f"{out}/table")
    return artifacts.read_vocabulary_text(spark, f"{out}/text")


def class_counts_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Class counts written as '(code,count)' lines and read back."""
    out = work_dir(spark, "class_counts")
    artifacts.write_class_counts(class_counts(spark, d), out)
    return artifacts.read_class_counts_text(spark, out)


def models_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """All models saved as one table and loaded back for the taxonomy."""
    out = work_dir(spark, "models")
    m = _model(spark, d)
    artifacts.save_models(m.models, out)
    models, missing = artifacts.load_models(spark, out, m.taxonomy)
    artifacts.report_missing_models(missing, f"{out}_missing")
    return models.select("node", "parent", "weights", "intercept")


# --- jobs --------------------------------------------------------------------------------

def _trained_set(spark: SparkSession, d: str) -> tuple[str, DataFrame]:
    """(folder with a stored space and models, labelled test articles) after jobs one and two."""
    root = work_dir(spark, "jobs")
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    articles = read_articles(spark, d)
    jobs.generate_space_job(spark, articles, lexicon, stops, f"{root}/space")
    jobs.train_model_job(spark, articles, lexicon, stops, f"{root}/space", f"{root}/models")
    tests = jobs.label_test_set_job(spark, read_table(spark, d, "testset_xml"),
                                    read_table(spark, d, "answer_lines"), f"{root}/testset")
    return root, tests


def _run_jobs(spark: SparkSession, d: str) -> tuple[DataFrame, str]:
    root, tests = _trained_set(spark, d)
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    preds, _missing = jobs.classify_job(spark, tests, lexicon, stops, f"{root}/space",
                                        f"{root}/models", f"{root}/classified")
    return preds, root


def missed_label_report(spark: SparkSession, d: str) -> DataFrame:
    """Per leaf, where test articles lose their true label: vocabulary, parent model or leaf model."""
    root, tests = _trained_set(spark, d)
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    return jobs.missed_label_report(spark, tests, lexicon, stops, f"{root}/space", f"{root}/models")


def retrain_with_feed(spark: SparkSession, d: str) -> DataFrame:
    """Models trained with the feed's labelled articles beside those in use, on the answered test set."""
    root, tests = _trained_set(spark, d)
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    feed = segmented.ingest(spark, stream_table(spark, d, "feed_lines", FEED_SCHEMA), f"{root}/feed")
    return jobs.retrain_with_feed(spark, read_articles(spark, d), feed, lexicon, stops, tests,
                                  f"{root}/space", f"{root}/models", f"{root}/retrained")


def segmented_corpus_job(spark: SparkSession, d: str) -> DataFrame:
    """The stored terms of all articles, grown by the feed's labelled ones: one row per document."""
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    rows = segmented.segmented_corpus_job(spark, read_articles(spark, d), stream_table(spark, d, "feed_lines", FEED_SCHEMA),
                                          lexicon, stops, work_dir(spark, "segmented_corpus"))
    return segmented.document_terms(rows)


def generate_space_job(spark: SparkSession, d: str) -> DataFrame:
    """Job one: class counts and vocabulary selected and stored."""
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    return jobs.generate_space_job(spark, read_articles(spark, d), lexicon, stops,
                                   work_dir(spark, "space"))


def train_model_job(spark: SparkSession, d: str) -> DataFrame:
    """Job two: every parent and leaf model trained from the stored space and stored."""
    root = work_dir(spark, "train")
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    articles = read_articles(spark, d)
    jobs.generate_space_job(spark, articles, lexicon, stops, f"{root}/space")
    models, _missing = jobs.train_model_job(spark, articles, lexicon, stops, f"{root}/space",
                                            f"{root}/models")
    return models


def label_test_set_job(spark: SparkSession, d: str) -> DataFrame:
    """Test-set preparation: XML articles labelled from the answer key and written."""
    return jobs.label_test_set_job(spark, read_table(spark, d, "testset_xml"),
                                   read_table(spark, d, "answer_lines"),
                                   work_dir(spark, "testset"))


def classify_job(spark: SparkSession, d: str) -> DataFrame:
    """Job three: the labelled test set classified with the stored models."""
    return _run_jobs(spark, d)[0]


def write_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Job three's predictions written as '(code_id,type_leaf...)' lines and read back."""
    preds, root = _run_jobs(spark, d)
    return artifacts.read_lines(spark, f"{root}/classified/predictions_text")


def evaluate_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Per-leaf precision, recall and F1 of the test-set predictions."""
    return scoring.evaluate(_run_jobs(spark, d)[0])


def holdout_evaluation(spark: SparkSession, d: str) -> DataFrame:
    """Per-leaf accuracy on a fifth of the labelled articles, kept out of training."""
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    return jobs.holdout_evaluation(spark, read_articles(spark, d), lexicon, stops)


def choose_vocabulary_settings(spark: SparkSession, d: str) -> DataFrame:
    """Accuracy on validation articles for eight pairs of minimum document frequency and vocabulary size."""
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    return jobs.choose_vocabulary_settings(spark, read_articles(spark, d), lexicon, stops)


def suspect_labels(spark: SparkSession, d: str) -> DataFrame:
    """Training articles whose text resembles another category more than their own, with that category."""
    m = _model(spark, d)
    return similarity.suspect_labels(similarity.unit_weights(m.term_frequency, terms.term_idf(m.document_frequency, m.n)))


def related_articles(spark: SparkSession, d: str) -> DataFrame:
    """The ten most similar training documents of every feed article, to file those that no model labels."""
    m = _model(spark, d)
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    feed = segmented.ingest(spark, stream_table(spark, d, "feed_lines", FEED_SCHEMA), work_dir(spark, "related_articles"))
    return jobs.related_articles(feed, make_segmenter(spark, lexicon, stops), m)


def unlabelled_topics(spark: SparkSession, d: str) -> DataFrame:
    """Topics of the feed articles that no model labels, to see what the taxonomy or its models miss."""
    m, root = _model(spark, d), work_dir(spark, "unlabelled_topics")
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    feed = segmented.ingest(spark, stream_table(spark, d, "feed_lines", FEED_SCHEMA), f"{root}/feed")
    return jobs.unlabelled_topics(feed, make_segmenter(spark, lexicon, stops), m, root)


def discover_words(spark: SparkSession, d: str) -> DataFrame:
    """Multi-character words found in the articles' text alone, and the lexicon extended by the new ones."""
    return jobs.discover_words(read_articles(spark, d), read_table(spark, d, "lexicon"), work_dir(spark, "discover_words"))


def codes_without_model(spark: SparkSession, d: str) -> DataFrame:
    """Codes of training, feed and test articles that no trained leaf model covers."""
    m = _model(spark, d)
    code = normalize_code(F.col("ccnc_cat")).alias("code")
    uses = {"n_training": m.documents.select(F.col("category").alias("code")),
            "n_feed": ingest_feed_stream(spark, d).select(code),
            "n_test": _labelled_test_set(spark, d).select(code)}
    return taxonomy.codes_without_model(
        uses, m.taxonomy, taxonomy.training_example_counts(m.binary_vectors, m.taxonomy))


def corpus_statistics_job(spark: SparkSession, d: str) -> DataFrame:
    """Documents per parent and per leaf code of the XML corpus, with text reports."""
    return jobs.corpus_statistics_job(read_table(spark, d, "xml_corpus"),
                                      work_dir(spark, "corpus_statistics"))


def term_space_job(spark: SparkSession, d: str) -> DataFrame:
    """Frequent non-stop words of the XML corpus, with a text report."""
    chunks, stops = _tables(spark, d, "xml_corpus", "stop_words")
    return jobs.term_space_job(chunks, stops, work_dir(spark, "term_space"))


def answer_key_statistics_job(spark: SparkSession, d: str) -> DataFrame:
    """Answer-key line counts per (parent, child), with a text report."""
    return jobs.answer_key_statistics_job(read_table(spark, d, "answer_lines"),
                                          work_dir(spark, "answer_statistics"))


def local_feature_selection_job(spark: SparkSession, d: str) -> DataFrame:
    """The 500 best (word, class) pairs of the XML corpus by ancestor-counted PMI."""
    chunks, lexicon, stops = _tables(spark, d, "xml_corpus", "lexicon", "stop_words")
    return jobs.local_feature_selection_job(spark, chunks, lexicon, stops)


def build_vocabulary_from_xml(spark: SparkSession, d: str) -> DataFrame:
    """Vocabulary selection run on the XML corpus."""
    chunks, lexicon, stops = _tables(spark, d, "xml_corpus", "lexicon", "stop_words")
    return jobs.build_vocabulary_from_xml(spark, chunks, lexicon, stops)


# --- approximate statistics and feed checks -------------------------------------------------

def approx_distinct_words_per_class(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct terms per class (HyperLogLog, within a few percent)."""
    m = _model(spark, d)
    return approx.distinct_words_per_class(m.row_words, m.classes)


def approx_frequent_words(spark: SparkSession, d: str) -> DataFrame:
    """Words in at least 1% of documents with their document frequency."""
    m = _model(spark, d)
    return approx.frequent_words(m.postings, m.n, 0.01)


def feed_delivery_report(spark: SparkSession, d: str) -> DataFrame:
    """Per delivered file: rows, lines, redeliveries, rejected lines, arrival span."""
    return approx.feed_delivery_report(read_table(spark, d, "feed_lines"))


# --- streams ------------------------------------------------------------------------------

def ingest_feed_stream(spark: SparkSession, d: str) -> DataFrame:
    """The feed ingested by a stream: one article per delivered line, earliest arrival kept."""
    root = work_dir(spark, "ingest")
    q = feed_stream.start_ingest(stream_table(spark, d, "feed_lines", FEED_SCHEMA), f"{root}/out",
                                 f"{root}/checkpoint", available_now=True)
    feed_stream.run_to_end(q)
    return feed_stream.ingested_articles(spark, f"{root}/out")


def _stream_inputs(spark: SparkSession, d: str):
    m = _model(spark, d)
    lexicon, stops = _tables(spark, d, "lexicon", "stop_words")
    vocab = m.vocabulary
    models = m.models
    return make_segmenter(spark, lexicon, stops), vocab, models


def classify_stream(spark: SparkSession, d: str) -> DataFrame:
    """The feed classified by a stream, once per delivered line."""
    root = work_dir(spark, "classify_stream")
    seg, vocab, models = _stream_inputs(spark, d)
    q = feed_stream.start_classifier(stream_table(spark, d, "feed_lines", FEED_SCHEMA), seg, vocab,
                                     models, f"{root}/out", f"{root}/checkpoint", available_now=True)
    feed_stream.run_to_end(q)
    return feed_stream.stored_predictions(spark, f"{root}/out")


def feed_accuracy_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Per arrival day of the feed: articles without vocabulary words, labels predicted, and recall."""
    articles = segmented.ingest(spark, stream_table(spark, d, "feed_lines", FEED_SCHEMA), work_dir(spark, "feed_accuracy"))
    return jobs.feed_accuracy_by_day(articles, *_stream_inputs(spark, d))


def stream_prediction_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running counts of predicted leaves over the classified stream."""
    root = work_dir(spark, "prediction_counts")
    seg, vocab, models = _stream_inputs(spark, d)
    q = feed_stream.start_prediction_counts(stream_table(spark, d, "feed_lines", FEED_SCHEMA), seg,
                                            vocab, models, f"{root}/out", f"{root}/checkpoint",
                                            available_now=True)
    feed_stream.run_to_end(q)
    return spark.read.parquet(f"{root}/out/prediction_counts")

