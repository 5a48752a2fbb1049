"""Plain-Python versions of the corpus jobs, one document and one model at a
time, used to check the Spark plans on small tables."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from taxonomist.functions.segment import segment_text


def normalize(code):
    return None if code is None else code.replace("．", ".")


def parent_of(code):
    return None if code is None else code.split(".", 1)[0]


def documents(articles: pd.DataFrame, lexicon: set, stops: set) -> dict:
    """(id, category) -> {"terms": [...], "rows": n, "name": max label}."""
    arts = articles.astype(object).where(articles.notna(), None)
    seen, docs = set(), {}
    max_len = max((len(w) for w in lexicon), default=0)
    for row in arts.itertuples(index=False):
        key_row = (row.id, row.title, row.content, row.ccnc_cat, row.ccnc_label)
        if key_row in seen:
            continue
        seen.add(key_row)
        terms = [t for t in segment_text(row.title, lexicon, max_len)
                 + segment_text(row.content, lexicon, max_len) if t not in stops]
        key = (row.id, normalize(row.ccnc_cat))
        d = docs.setdefault(key, {"terms": [], "rows": 0, "name": None})
        d["terms"].extend(terms)
        d["rows"] += 1
        if row.ccnc_label is not None and (d["name"] is None or row.ccnc_label > d["name"]):
            d["name"] = row.ccnc_label
    return docs


def class_counts(docs: dict) -> dict:
    out = {}
    for (_id, cat) in docs:
        if cat is not None and "." in cat:
            out[cat] = out.get(cat, 0) + 1
            p = parent_of(cat)
            out[p] = out.get(p, 0) + 1
    return out


def vocabulary(docs: dict, classes: dict, min_df: int = 2, k: int = 500) -> list[tuple]:
    n = len(docs)
    df, a = {}, {}
    for (_id, cat), d in docs.items():
        for w in set(d["terms"]):
            df[w] = df.get(w, 0) + 1
            a[(w, cat)] = a.get((w, cat), 0) + 1
    best = {}
    for w, f in df.items():
        if f < min_df or not classes:
            continue
        best[w] = max(Fraction(a.get((w, c), 0) * n + 1, f * nc + 1) for c, nc in classes.items())
    order = sorted(best, key=lambda w: (-best[w], w.encode("utf-8")))[:k]
    return [(i, w, df[w], math.log(n // df[w]), math.log(best[w])) for i, w in enumerate(order)]


def taxonomy(docs: dict) -> dict:
    tax = {}
    for (_id, cat) in docs:
        if cat is not None and "." in cat:
            tax.setdefault(parent_of(cat), set()).add(cat)
    return {p: sorted(c) for p, c in tax.items()}


def vectors(docs: dict, vocab: list[tuple]) -> dict:
    index = {w: i for i, w, *_ in vocab}
    return {key: sorted({index[t] for t in d["terms"] if t in index})
            for key, d in docs.items() if d["terms"]}


def train(xs: list[list[int]], ys: list[int], dim: int, iterations: int = 10) -> np.ndarray:
    w = np.zeros(dim)
    n = len(xs)
    if n == 0:
        return w
    for t in range(1, iterations + 1):
        g = np.zeros(dim)
        for idx, y in zip(xs, ys):
            margin = round(sum(w[i] for i in idx), 9)
            if y * margin < 1:
                for i in idx:
                    g[i] += y
        eta = 1 / math.sqrt(t)
        new = (1 - 0.01 * eta) * w + eta * g / n
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


def models(vecs: dict, tax: dict, dim: int) -> dict:
    out = {}
    items = list(vecs.items())
    for p, kids in tax.items():
        xs = [v for _k, v in items]
        ys = [1 if parent_of(k[1]) == p and k[1] is not None else -1 for k, _v in items]
        out[p] = (None, len(xs), train(xs, ys, dim))
        under = [(k, v) for k, v in items if k[1] is not None and parent_of(k[1]) == p]
        for leaf in kids:
            xs = [v for _k, v in under]
            ys = [1 if k[1] == leaf else -1 for k, _v in under]
            out[leaf] = (p, len(xs), train(xs, ys, dim))
    return out


def classify(indices: list[int], mods: dict) -> list[str]:
    def accepts(node):
        w = mods[node][2]
        return round(sum(w[i] for i in indices), 9) > 0

    parents = {node for node, (p, _n, _w) in mods.items() if p is None and accepts(node)}
    return sorted(node for node, (p, _n, _w) in mods.items()
                  if p is not None and p in parents and accepts(node))
