"""The main text of web pages, with per-host wrappers inferred from the pages.

A wrapper is a union-free regular expression over text slots: the block streams
of the host's pages are aligned one after another; a block that only some pages
have becomes optional, blocks that follow each other with the same markup become
a repeated group, and differing text becomes an open slot. Every slot is then
labelled text or furniture from all its pages: text that never varies, mostly
links, and markup that names menus, footers, adverts or comments speak against
it, an article element speaks for it. Each page is matched against the wrapper
of its host, and its text is what falls into the text slots.

Tasks merge the wrappers of their own pages first, so a host of any size sends
one row per task to the shuffle.

Defined results: a null page is empty and has the text ''. A null address
belongs to the empty host. Repeated pages are extracted alike. An empty table
gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast
from taxonomist.llm.batches import key_groups
from taxonomist.llm.page_text import Block, read_blocks
from taxonomist.llm.url_filter import host_of
from taxonomist.session import ship_package, work_dir

LONGEST_GROUP = 6
CONSTANT_PAGES = 5
LINK_SHARE = 0.5
HOSTS_IN_TASK = 2_000
BROADCAST_HOSTS = 50_000
#: Costs of a match: a step back in the wrapper, other text than a constant slot's, links for text or text for links.
STEP_BACK, OTHER_TEXT, OTHER_KIND = 3.0, 4.0, 0.5
MATCHES_KEPT = 20_000


@dataclass(frozen=True)
class Slot:
    path: str
    text: str | None      # the text if it never varied
    pages: int
    chars: int
    linked: int
    in_article: bool
    repeated: bool = False
    optional: bool = False
    named: bool = False   # its markup names it furniture
    beside: bool = False  # outside the article of a page that has one

    @property
    def place(self) -> tuple:
        """Only blocks of the same place share a slot."""
        return self.path, self.in_article, self.named, self.beside

    @property
    def mostly_links(self) -> bool:
        return self.linked > LINK_SHARE * self.chars


def _joined(a: Slot, b: Slot, pages: int, repeated: bool) -> Slot:
    return Slot(a.path, a.text if a.text == b.text else None, pages, a.chars + b.chars, a.linked + b.linked,
                a.in_article, repeated or a.repeated or b.repeated, a.optional or b.optional, a.named, a.beside)


def fold(slots: list[Slot]) -> list[Slot]:
    """Adjacent groups of the same markup as one repeated group."""
    out: list[Slot] = []
    for slot in slots:
        out.append(slot)
        found = True
        while found:
            found = False
            for n in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
                if all(a.place == b.place for a, b in zip(out[-n:], out[-2 * n:-n])):
                    group = [_joined(a, b, max(a.pages, b.pages), True) for a, b in zip(out[-2 * n:-n], out[-n:])]
                    out[-2 * n:] = group
                    found = True
                    break
    return out


def align(a: list[Slot], b: list[Slot]) -> list[Slot]:
    """The expression that covers both: common slots joined in order, all others optional."""
    in_a, in_b = [s.place for s in a], [s.place for s in b]
    if in_a == in_b:
        return [_joined(x, y, x.pages + y.pages, False) for x, y in zip(a, b)]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if in_a[i] == in_b[j] else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and in_a[i] == in_b[j]:
            out.append(_joined(a[i], b[j], a[i].pages + b[j].pages, False))
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and common[i + 1][j] >= common[i][j + 1]):
            out.append(replace(a[i], optional=True))
            i += 1
        else:
            out.append(replace(b[j], optional=True))
            j += 1
    return fold(out)


def block_slots(blocks: list[Block]) -> list[Slot]:
    """One slot for each block of a page."""
    has_article = any(b.in_article and not b.named for b in blocks)
    return [Slot(b.path, b.text, 1, len(b.text), b.linked, b.in_article, named=b.named,
                 beside=has_article and not b.in_article) for b in blocks]


def page_slots(blocks: list[Block]) -> list[Slot]:
    return fold(block_slots(blocks))


def text_slots(wrapper: list[Slot]) -> list[bool]:
    """Which slots hold text, by the evidence for and against each."""
    pages = max((s.pages for s in wrapper), default=0)

    def evidence(s: Slot) -> int:
        return 1 + 2 * s.in_article - 2 * s.mostly_links - s.beside

    def is_template(s: Slot) -> bool:
        # An article's own words can recur in copies; those of its template stand on most pages.
        return s.text is not None and s.pages >= CONSTANT_PAGES and (not s.in_article or 2 * s.pages > pages)

    varies = any(s.text is None and evidence(s) - 3 * s.named > 0 for s in wrapper)
    labels = [evidence(s) - 3 * s.named - 3 * (varies and is_template(s)) > 0 for s in wrapper]
    if any(labels) or pages < CONSTANT_PAGES:
        return labels
    # Names that would leave a whole host without text are misleading.
    return [s.text is None and evidence(s) > 0 for s in wrapper]


def match(blocks: list[Slot], wrapper: list[Slot]) -> list[int | None]:
    """The wrapper's slot for each block, by the cheapest way through the expression.

    Leaving out slots that are not optional costs, and so does going back other
    than to repeat a slot. Blocks of a place that the wrapper lacks get None.
    """
    places: dict[tuple, list[int]] = {}
    for j, slot in enumerate(wrapper):
        places.setdefault(slot.place, []).append(j)
    found = [places.get(b.place, []) for b in blocks]
    if all(len(slots) <= 1 for slots in found):
        return [slots[0] if slots else None for slots in found]
    needed = [0, *accumulate(not s.optional for s in wrapper)]

    def step(before: int, to: int) -> float:
        if to > before:
            return needed[to] - needed[before + 1]
        return 0.0 if to == before and wrapper[to].repeated else STEP_BACK

    ways: dict[int, tuple[float, tuple | None]] = {-1: (0.0, None)}  # slot: cost, (slot, way before)
    for block, slots in zip(blocks, found):
        if not slots:
            continue
        after = {}
        for j in slots:
            slot = wrapper[j]
            cost, before = min((ways[i][0] + step(i, j), i) for i in ways)
            cost += OTHER_TEXT * (slot.text is not None and slot.text != block.text)
            after[j] = (cost + OTHER_KIND * (slot.mostly_links != block.mostly_links), (before, ways[before][1]))
        ways = after
    last = min(ways, key=lambda j: (ways[j][0] + needed[-1] - needed[j + 1], j))
    way, out = (last, ways[last][1]), []
    for slots in reversed(found):
        out.append(way[0] if slots else None)
        way = way[1] if slots else way
    return out[::-1]


def as_expression(wrapper: list[Slot]) -> str:
    """The wrapper as text: ``path#`` for an open slot, ``+`` for repeated and ``?`` for optional ones."""
    return " ".join(s.path + ("#" if s.text is None else "") + "+" * s.repeated + "?" * s.optional for s in wrapper)


def _wrapper_batch(wrappers: dict[str, list[Slot]]) -> pa.RecordBatch:
    stored = [json.dumps([astuple(s) for s in w]) for w in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(stored, pa.string())], ["host", "wrapper"])


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, list[Slot]] = {}
    for batch in batches:
        for host, page in zip(batch.column(0), batch.column(1)):
            host, slots = host.as_py(), page_slots(read_blocks(page.as_py() or "", with_named=True))
            wrappers[host] = align(wrappers[host], slots) if host in wrappers else slots
            if len(wrappers) > HOSTS_IN_TASK:
                yield _wrapper_batch(wrappers)
                wrappers = {}
    if wrappers:
        yield _wrapper_batch(wrappers)


def _stored_labels(wrapper: list[Slot]) -> str:
    """Slots and labels for matching; only text that recurs is worth comparing."""
    slots = [s if s.pages >= CONSTANT_PAGES else replace(s, text=None) for s in wrapper]
    return json.dumps([[astuple(s) for s in slots], text_slots(wrapper)])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hosts, parts in key_groups(batches, ["host"], ["host", "wrapper"]):
        wrapper = None
        for part in parts:
            slots = [Slot(*s) for s in json.loads(part.as_py())]
            wrapper = slots if wrapper is None else align(wrapper, slots)
        yield pa.RecordBatch.from_arrays(
            [hosts[:1], pa.array([as_expression(wrapper)]), pa.array([_stored_labels(wrapper)])], ["host", "expression", "slots"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, expression, slots with their labels as JSON) from pages (host, html)."""
    ship_package(pages.sparkSession)
    parts = pages.select("host", "html").mapInArrow(_partial, "host string, wrapper string")
    return (parts.repartition("host").sortWithinPartitions("host", "wrapper")
            .mapInArrow(_whole, "host string, expression string, slots string"))


class Wrapper:
    """A host's labelled wrapper, which remembers how pages of the same make match."""

    def __init__(self, stored: str):
        slots, self.labels = json.loads(stored)
        self.slots = [Slot(*s) for s in slots]
        self.constants = {s.text for s in self.slots if s.text is not None}
        self.known: dict[tuple, list[bool]] = {}

    def text_of(self, blocks: list[Block]) -> str:
        slots = block_slots(blocks)
        make = tuple((s.place, s.mostly_links, s.text if s.text in self.constants else None) for s in slots)
        kept = self.known.get(make)
        if kept is None:
            if len(self.known) >= MATCHES_KEPT:
                self.known.clear()
            kept = self.known[make] = [j is None or self.labels[j] for j in match(slots, self.slots)]
        return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrapper_of = lru_cache(maxsize=64)(Wrapper)
    for batch in batches:
        texts = [wrapper_of(slots.as_py()).text_of(read_blocks(page.as_py() or "", with_named=True))
                 for page, slots in zip(batch.column("html"), batch.column("slots"))]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for pages (page_id, url, html)."""
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
    path = work_dir(spark, "wrappers")
    infer_wrappers(rows).write.parquet(path)
    known = checked_broadcast(spark.read.parquet(path).select("host", "slots"), BROADCAST_HOSTS)
    return (rows.join(known, "host").select("page_id", "url", "html", "slots")
            .mapInArrow(_texts, "page_id bigint, url string, text string"))
