"""Document operators against plain-Python versions on small, odd rows."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from taxonomist.llm import (
    encoder, exact_dedup, mixing, near_dedup, packing, quality_rules, token_blocks, token_output, weak_quality,
)
from taxonomist.session import work_dir
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, row bigint, size bigint, label string"

# Made-up texts: copies, near copies, nulls, blanks, one very long text and one with control strings.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "One", "one two", "a  b", "a b", "a\nb", BASE, BASE, BASE.replace("word30", "other"),
         BASE.upper(), BASE.replace("word5 ", "x "), "the cat sat on the mat\n" * 30, "### %%% $$$ &&& " * 20,
         " ".join(f"w{i % 997}" for i in range(30_000)), "<|endoftext|> é 日本 \x1c\x85 's"]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns share names with working columns of the operators.
    rows = [(i, t, [None, "b", "a"][i % 3], 7, 7, "x") for i, t in enumerate(TEXTS)]
    path = work_dir(spark, "test-documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark, docs):
    path = work_dir(spark, "test-no-documents")
    docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


def token_ids(text):
    tokenizer = Tokenizer.from_str(encoder.tokenizer_spec())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_equal_texts_keep_the_smallest_id_also_when_digests_collide(docs, digest):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    found = exact_dedup.group_copies(docs, digest=digest).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(TEXTS)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a  b"), (None, "c")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.text) for r in exact_dedup.keep_first_copies(rows).collect() if r.doc_id) == [(1, "a b")]
    assert exact_dedup.keep_first_copies(rows).count() == 2


def shingles(text, width):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def linked(texts, width, percent):
    sets, label = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("rows_in_posting, docs_in_block", [(50_000, 1_000), (4, 3)])
def test_near_duplicates_equal_all_pairs(docs, spark, monkeypatch, rows_in_posting, docs_in_block):
    monkeypatch.setattr(near_dedup, "POSTING_ROWS", rows_in_posting)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", docs_in_block)
    rng = random.Random(3)
    texts = TEXTS + [" ".join(w if rng.random() > 0.02 else "new" + str(rng.random()) for w in BASE.split()) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.id: r for r in near_dedup.near_duplicates(table, width=3, percent=85).collect()}
    assert [found[i].component_id for i in range(len(texts))] == linked(texts, 3, 85)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 3)) for t in texts]


def test_only_texts_that_stay_apart_meet_the_whole_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 10)
    members = spark.range(200).select("id", F.lit(1).alias("cluster"), F.lit(5).alias("n_shingles"))
    joined = spark.range(1, 200).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("other"))
    assert near_dedup._unlinked_pairs(members, joined).isEmpty()
    met = near_dedup._unlinked_pairs(members, joined.where("node < 197")).collect()
    tasks = {}
    for r in met:
        tasks.setdefault((r.low, r.high), set()).add(r.id)
    assert all({a, b} <= set.union(*(t for t in tasks.values() if a in t and b in t), set())
               for a in (197, 198, 199) for b in range(200))
    assert len(met) < 300


def test_mixture_meets_every_target(docs):
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    rows = mixing.mix_documents(docs).collect()
    totals = Counter()
    for r in rows:
        assert r.size == sizes[r.id] and r.copies * r.size + r.extra <= 2 * r.size
        totals[r.source] += r.copies * r.size + r.extra
    targets = {r.source: r.target for r in rows}
    assert all(abs(totals[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert {r.source: r.target <= 2 * r.source_size for r in rows} == dict.fromkeys(targets, True)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(totals.values())


def test_mixture_of_whole_documents_cuts_no_text(docs):
    taken = Counter(r.text for r in mixing.mixed_rows(docs, whole_documents=True).collect())
    expected = Counter()
    for r in mixing.mix_documents(docs).collect():
        expected[TEXTS[r.id]] += r.copies + (2 * r.extra >= r.size) if r.size else 0
    assert taken == +expected


def test_token_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 127, 128, 129, 3000):
        for top in (1, 2, 50_000, 2**32 - 1):
            ids = (rng.zipf(1.2, n) % top).astype(np.uint32)
            assert (token_blocks.decode(token_blocks.encode(ids)) == ids).all()


def test_token_output_reads_back(docs, no_docs, spark):
    path = work_dir(spark, "test-tokens")
    token_output.write_tokens(docs, path, end_id=0)
    start = 0
    for r in token_output.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = token_ids(TEXTS[r.doc_id]) + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = work_dir(spark, "test-no-tokens")
    token_output.write_tokens(no_docs, empty)
    assert token_output.read_tokens(spark, empty).count() == 0


def test_packing_places_every_token_once(docs):
    pieces = packing.pack_documents(docs, end_id=1, window=256).collect()
    texts, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.length == len(ids)
        texts[p.doc_id] += ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert texts == {i: token_ids(t) + [1] for i, t in enumerate(TEXTS)}
    assert all(n == 256 or (n < 256 and n & (n - 1) == 0) for n in windows.values())


def test_retrieval_ranks_shared_rare_tokens_first():
    docs = [np.array(d) for d in ([1, 2, 3, 9], [1, 5, 6], [2, 3, 9, 7], [1, 8, 8], [1, 10, 11])]
    assert np.argsort(-packing.Index(docs).scores(docs[0]))[:2].tolist() == [0, 2]


def test_windows_take_the_best_unused_neighbour():
    """Against a scan of all documents for every pick, with copies, ties and documents without neighbours."""
    rng = np.random.default_rng(3)
    docs = [(i, rng.integers(2, 60 if i % 3 else 10**6, rng.integers(1, 30)).astype("<u4")) for i in range(300)] + [(300 + i, np.array([1], "<u4")) for i in range(50)]
    index, unused, order, filled, seed = packing.Index([ids for _, ids in docs]), set(range(len(docs))), [], 0, None
    while unused:
        scores = np.zeros(len(docs)) if seed is None else index.scores(docs[seed][1])
        pick = min(unused, key=lambda at: (-scores[at], at))
        unused.remove(pick)
        order.append(pick)
        filled += len(docs[pick][1])
        if filled >= 64:
            filled, seed = filled - 64, pick if filled > 64 else None
        elif seed is None:
            seed = pick
    carried = []
    windows = [*packing.fill_windows(docs, carried, 64), carried]
    assert list(dict.fromkeys(piece[0] for pieces in windows for piece in pieces)) == order


def test_many_empty_texts_pack_quickly():
    docs, begun = [(i, np.array([1], "<u2")) for i in range(200_000)], time.monotonic()
    assert sum(map(len, packing.fill_windows(docs, [], 2048))) == 200_000 // 2048 * 2048
    assert time.monotonic() - begun < 20


def test_large_groups_of_copies_get_the_same_group(spark):
    arrivals = spark.createDataFrame([(c, i) for i, c in enumerate("aaaaaabbbcd")], "digest string, id long")
    groups = arrivals.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    want = sorted(map(tuple, arrivals.join(groups, "digest").collect()))
    for large in (0, 1, 3, 100):
        assert sorted(map(tuple, exact_dedup._with_group(arrivals, groups, large).collect())) == want


def repeated_window_words(words):
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)})


def test_quality_figures_equal_plain_python(docs):
    found = {r.doc_id: r for r in quality_rules.judge(docs, [0.0] * quality_rules.BUCKETS, -1.0).collect()}
    for i, t in enumerate(TEXTS):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        repeats = repeated_window_words(words)
        assert (found[i].n_words, found[i].word_chars, found[i].n_symbols, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), repeats), i
        assert found[i].base_failed == (len(words) < 10 or 100 * repeats > 20 * len(words))


def test_empty_tables_give_empty_results(no_docs):
    for result in (exact_dedup.keep_first_copies(no_docs), near_dedup.keep_one_of_each(no_docs), mixing.mixed_rows(no_docs),
                   packing.pack_documents(no_docs), quality_rules.judge(no_docs, [0.0] * quality_rules.BUCKETS, 0.0)):
        assert result.count() == 0
    assert weak_quality.fit_scorer(no_docs).weights.any() == 0


def test_classifiers_agree_with_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    score = weak_quality.quality_score(weak_quality.fit_scorer(docs, labels.where("doc_id % 2 = 0")), F.col("text"))
    known = docs.join(labels, "doc_id")
    weak = known.where("doc_id % 2 = 1").select("quality", "toxic", (score >= 0.5).alias("kept")).toPandas()
    trusted = quality_rules.trusted_ids(labels.where("doc_id % 2 = 0"))
    judged = quality_rules.judge(known.where("doc_id % 2 = 1"), quality_rules.fit_ratio(docs, trusted), -0.06).toPandas()
    for found in (weak, judged[~judged.base_failed]):
        assert found[(found.quality == 1) & (found.toxic == 0)].kept.mean() > 0.9
        assert found[found.quality == 0].kept.mean() < 0.4
    assert weak[weak.quality == 0].kept.mean() < 0.1


def test_a_poor_labeller_is_overruled():
    """Two labellers and the known label: the first votes bad on good documents, the second only on bad ones."""
    bad, good, none = weak_quality.BAD, weak_quality.GOOD, weak_quality.NONE
    known = {(good, good, good): 500, (bad, good, good): 50, (good, bad, bad): 100, (good, good, bad): 30}
    seen = Counter()
    for p, n in known.items():
        seen[*p[:2], none] += 20 * n
    model = weak_quality.estimate(known | dict(seen))
    assert model.belief[bad, good, none] > 0.5 > model.belief[good, bad, none]
    assert model.bad_votes_on_good[0] == pytest.approx(50 / 550, abs=0.03) and model.bad_votes_on_good[1] < 0.01
    assert model.bad_votes_on_bad[1] > 0.5
    alone = weak_quality.estimate(seen)
    assert alone.belief[bad, good, none] < 0.5 < alone.belief[good, good, none]


def test_special_tokens_are_text_or_tokens():
    spec = encoder.tokenizer_spec()
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>  y\n", "plain text here"]
    for as_text in (True, False):
        plain = Tokenizer.from_str(spec)
        plain.encode_special_tokens = as_text
        found = encoder.Encoder(spec, as_text).encode(texts)
        assert [f.tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_and_marks_take_the_merges_directly():
    """Made-up pieces of text; each text's ids equal those that the tokenizer gives for the whole of it."""
    spec = encoder.tokenizer_spec()
    plain = Tokenizer.from_str(spec)
    plain.encode_special_tokens = True
    whole = lambda text: plain.encode(text, add_special_tokens=False).ids
    parts = ["Word", "é", "日本", "한", "α", "²", "19", ".", "!-", "_", "'s", "'", "\n", "\t", " ", " ", "\xa0", "ÿ", "×", "👍"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, n % 12)) for n in range(3000)]
    assert [ids.tolist() for ids in encoder.Encoder(spec).encode(texts)] == [whole(t) for t in texts]

    direct = encoder.Encoder(spec)
    direct.tokenizer = None
    usual = "Word, élan (of 19 words). Next: 日本 word"
    assert [ids.tolist() for ids in direct.encode([usual])] == [whole(usual)]


@pytest.mark.parametrize("rate", [1e-6, 0.5, 1.0, 2.0, 100.0, 1e6])
def test_balanced_rates_reach_any_target(spark, rate):
    found = mixing.balanced_rates(spark.createDataFrame([(1000, 1000 * rate)], "source_size bigint, target double")).first()
    assert found.rate == pytest.approx(rate)


def test_one_listed_insult_does_not_condemn_a_long_text():
    story = " ".join(f"word{i}" for i in range(1000)).encode()
    assert weak_quality.votes(story + b" took out the trash")[-1] == weak_quality.GOOD
    assert weak_quality.votes(story + b" you stupid clown" * 3)[-1] == weak_quality.BAD
    assert weak_quality.votes(b"what a loser")[-1] == weak_quality.BAD


def test_toxic_words_are_learned_from_labels(spark):
    """Made-up insults in a made-up language; equal texts count once, null labels not at all."""
    texts = [f"Grumpf! blarg, w{i} common" for i in range(4)] + [f"clean w{i} common" for i in range(60)]
    texts += ["copied common"] * 5 + [None, "unlabelled blarg"]
    rows = [(i, t, None if t == "unlabelled blarg" else int(i < 4 or t == "copied common")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned = weak_quality.toxic_words(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert learned == {b"grumpf", b"blarg"}
    assert weak_quality.votes("GRUMPF. a blarg".encode(), learned)[-1] == weak_quality.BAD
    assert weak_quality.votes(b"only blarg here", learned)[-1] == weak_quality.GOOD
    assert weak_quality.toxic_words(table, table.where("false")) == frozenset()
