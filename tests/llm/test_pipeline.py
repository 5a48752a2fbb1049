"""All stages of the corpus pipeline on small, odd rows."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from taxonomist.llm import encoder
from taxonomist.session import work_dir

DOCUMENTS = "doc_id bigint, text string, source string, lang string, size bigint, row bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def story(seed, n_words=120):
    """Made-up prose of different common words."""
    rng = np.random.default_rng(seed)
    words = ["river", "garden", "teacher", "window", "letter", "summer", "market", "village", "music", "winter", "doctor", "bridge",
             "paper", "morning", "family", "station", "kitchen", "mountain", "friend", "story"]
    said = [f"{words[a]} {words[b]} of the {words[c]}{chr(97 + d)}" for a, b, c, d in rng.integers(0, 20, (n_words // 5 + 1, 4))]
    return ". The ".join(said) + "."


def tables(spark, docs):
    folder = work_dir(spark, "test-pipeline")
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def run_stages(spark, folder):
    """The documents after each stage."""
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        path = work_dir(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        after.append(docs)
    return after


def test_odd_rows_pass_all_stages(spark):
    texts = [story(i) for i in range(40)]
    near = texts[3].replace(texts[3].split()[-1], "end.")
    texts += [texts[0], texts[0], texts[1].replace(" ", "  "), near, None, "", " \n", "word", story(99, 30_000)]
    rows = [(i, t, ["a", "b", None][i % 3], None, 7, i) for i, t in enumerate(texts)] + [(5, texts[5], "b", None, 7, 5), (None, story(77), None, None, None, None)]
    folder = tables(spark, rows)
    good, exact, distinct, mixed, packed = run_stages(spark, folder)
    for docs in (good, exact, distinct, mixed):
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    kept = {r.doc_id for r in good.collect()}
    assert set(range(40)) <= kept
    assert {r.doc_id for r in exact.collect()} == kept - {40, 41, 42} and exact.where("doc_id = 5").count() == 1
    assert {r.doc_id for r in distinct.collect()} == kept - {40, 41, 42, 43}

    tokenizer = Tokenizer.from_str(encoder.tokenizer_spec())
    tokenizer.encode_special_tokens = True
    encode = lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    want = [encode(r.text) for r in mixed.collect()]
    pieces = [np.frombuffer(r.ids, "<u4") for r in packed.where("length = doc_tokens").collect()]
    assert packed.selectExpr("sum(length)").first()[0] == sum(map(len, want))
    assert pieces and {p.tobytes() for p in pieces} <= {w.tobytes() for w in want}


def test_no_documents_give_no_windows(spark):
    assert [docs.count() for docs in run_stages(spark, tables(spark, []))] == [0] * 5
