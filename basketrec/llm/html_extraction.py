"""Extract the main text of web pages using wrappers induced from all pages of each host.

A host's pages are clustered into *families* of similar layouts. Each page's layout is aligned with
its family's prototype, which assigns every text block to a *slot*. Spark then counts the pages for
each slot and text. Recurring texts form the family's template. Among the variable content, the
region with the most prose is taken as the article, which separates it from teasers and reader
comments. Markup labeled as a menu, advert or other boilerplate is dropped first, so extraction also
works for hosts with a single page.

Only hashes and layouts are shuffled for the statistics, and they are pre-aggregated in each task.
Every slot is kept, however rare. A page is joined only with the slots of its own layout, so the
per-page payload does not grow with the number of layouts on its host.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    every,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from basketrec.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Node,
    Page,
    align_layout,
    layout_similarity,
    stable_hash,
    hash_layout_features,
)
from basketrec.llm.frames import store, materialize_result
from basketrec.llm.texts import as_bytes, make_text_udf
from basketrec.operators.groups import skewed_join

# Two layouts are similar if more than this fraction of the smaller one's nodes match.
LAYOUT_SIMILARITY_THRESHOLD = 0.5
# Smaller groups have too few pages to detect constant text, so they merge into the nearest family.
MIN_FAMILY_PAGES = 3
# A text in a variable slot is constant if it appears on at least this fraction of the slot's pages.
CONSTANT_TEXT_THRESHOLD = 0.9
# A slot counts as rotating boilerplate only if at most this fraction of its pages has unique text.
UNIQUE_TEXT_THRESHOLD = 0.1
# Text outside the article's paragraphs is treated as navigation above this link density.
LINK_DENSITY_THRESHOLD = 0.7
# Score multiplier for a region that directly follows a title.
TITLE_BONUS = 3

_BLOCKS_SCHEMA = """array<struct<
    node: int, is_prose: boolean, region: int, repeats: boolean, in_article: boolean,
    text: long, weight: long
>>"""
_SLOT_KEY = ["host", "family", "slot"]


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower(url_col), pattern, 1), lit(""))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a wrapper for each ``(host, family)`` from the ``url`` and ``html`` of all pages.

    A wrapper consists of one row with its ``prototype`` and one row of ``facts`` per ``slot``.
    Pages with identical text count once, so duplicate articles are not mistaken for template text.
    """
    return _induce_from_outlines(_build_page_outlines(pages))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract each row's article from ``html`` into ``text``, replacing any column of that name.

    ``wrappers`` default to those induced from the same pages. Character references are decoded,
    whitespace is collapsed, and blocks are joined in document order with a single space. Null or
    empty HTML yields empty text, and malformed or truncated markup is parsed on a best-effort
    basis. Pages with no host or no matching wrapper fall back to their own markup and text.
    Duplicate rows are preserved, and empty input produces empty output.
    """

    def build_layout_wrappers() -> DataFrame:
        outlines = _build_page_outlines(pages)
        return _resolve_layout_wrappers(
            _induce_from_outlines(outlines) if wrappers is None else wrappers, outlines
        )

    layout_hash = xxhash64(make_text_udf(_extract_layouts, "string")("html")).alias(
        "layout_hash"
    )
    keyed_pages = pages.select(
        struct("*").alias("row"), extract_host().alias("host"), layout_hash
    )
    text = make_text_udf(_extract_text_batch, "string")("row.html", "wrapper")
    joined = skewed_join(
        keyed_pages,
        materialize_result(build_layout_wrappers),
        ["host", "layout_hash"],
        "left",
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the distinct ``(host, layout, blocks)`` rows for pages that have a host."""
    outline = make_text_udf(_outline_batch, f"layout string, blocks {_BLOCKS_SCHEMA}")(
        "html"
    )
    pages_with_host = pages.select(extract_host().alias("host"), "html").where(
        "host IS NOT NULL"
    )
    return store(pages_with_host.select("host", inline(array(outline))).distinct())


def _induce_from_outlines(outlines: DataFrame) -> DataFrame:
    layouts = store(outlines.groupBy("host", "layout").count())
    prototypes = store(_select_prototypes(layouts))
    aligned = store(
        _align_to_prototypes(layouts.drop("count"), prototypes).drop("prototype")
    )
    blocks = store(
        skewed_join(outlines, aligned, ["host", "layout"])
        .withColumn("page", xxhash64("blocks.text"))
        .select("host", "family", "page", "slots", inline("blocks"))
        .withColumn("slot", expr("IF(is_prose, ~slots[node], slots[node])"))
        .withColumn("region", expr("slots[region]"))
        .drop("slots", "node", "is_prose")
    )
    families = prototypes.withColumn("family", xxhash64("prototype.layout"))
    return families.unionByName(_compute_slot_stats(blocks), allowMissingColumns=True)


def _select_prototypes(layouts: DataFrame) -> DataFrame:
    """Return ``(host, prototype)`` per family. Pages vote for the most common similar layout."""
    candidates = layouts.select("host", struct("count", "layout").alias("prototype"))
    voted_layout = when(col("is_alike"), col("prototype")).otherwise(col("layout"))
    selected = (
        _with_nearest_prototype(layouts, candidates)
        .groupBy("host", voted_layout.alias("layout"))
        .agg(F.sum("count").alias("votes"))
        .where(col("votes") >= MIN_FAMILY_PAGES)
        .join(layouts, ["host", "layout"])
        .select("host", struct("count", "layout").alias("prototype"))
    )
    most_common = candidates.groupBy("host").agg(F.max("prototype").alias("prototype"))
    return selected.unionByName(most_common).distinct()


def _with_nearest_prototype(layouts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``prototype``: the most common similar candidate (``is_alike``), or else the nearest.

    Each layout is compared only with the most common candidate for each of its features, rather
    than with every candidate on its host.
    """
    features_udf = make_text_udf(_layout_features_batch, "array<long>")
    top_candidates = (
        candidates.withColumn("trait", explode(features_udf("prototype.layout")))
        .groupBy("host", "trait")
        .agg(F.max("prototype").alias("leader"))
    )
    layout_features = layouts.withColumn("trait", explode(features_udf("layout")))
    ranked_candidates = sort_array(collect_set("leader"), asc=False)["layout"]
    grouped = skewed_join(layout_features, top_candidates, ["host", "trait"]).groupBy(
        *layouts.columns
    )
    best_match = make_text_udf(
        _choose_prototype_batch, "prototype string, is_alike boolean"
    )("leaders", "layout")
    return grouped.agg(to_json(ranked_candidates).alias("leaders")).select(
        *layouts.columns, inline(array(best_match))
    )


def _align_to_prototypes(layouts: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add each layout's ``family``, its ``prototype``, and the ``slots`` of the layout's nodes."""
    slots = make_text_udf(_align_batch, "array<long>")("layout", "prototype")
    nearest = _with_nearest_prototype(layouts, prototypes).drop("is_alike")
    return nearest.withColumns({"family": xxhash64("prototype"), "slots": slots})


def _compute_slot_stats(blocks: DataFrame) -> DataFrame:
    """Compute each slot's constant texts, its region, and the weight of its variable text.

    Each text is classified separately, so unique content is kept even if other pages have
    boilerplate in the same slot.
    """
    text_stats = store(
        blocks.groupBy(*_SLOT_KEY, "text").agg(
            count_distinct("page").alias("n_text"),
            F.sum("weight").alias("weight"),
            F.min("region").alias("region"),
            F.max("repeats").alias("repeats"),
            # Require three pages for text inside an article, since two often match by chance.
            F.max(when(col("in_article"), 3).otherwise(2)).alias("enough"),
        )
    )
    distinct_text_counts = text_stats.groupBy(*_SLOT_KEY).agg(
        count("*").alias("n_wordings")
    )
    slot_page_counts = blocks.groupBy(*_SLOT_KEY).agg(
        count_distinct("page").alias("n_slot")
    )
    texts = skewed_join(
        text_stats,
        store(slot_page_counts.join(distinct_text_counts, _SLOT_KEY)),
        _SLOT_KEY,
    )

    # Text cardinality grows with page count in content slots, but not in template slots. A text is
    # frequent if it recurs often, or if it recurs at all in a low-cardinality slot.
    is_frequent = expr(
        "n_text >= enough AND greatest(n_text, n_slot / n_wordings) >= sqrt(n_slot)"
    )
    frequent_texts = texts.where(is_frequent).select(*_SLOT_KEY, "text")
    unique_text_page_counts = store(
        skewed_join(blocks, frequent_texts, frequent_texts.columns, "left_anti")
        .groupBy(*_SLOT_KEY)
        .agg(count_distinct("page").alias("n_owners"))
    )
    is_rotating = zeroifnull("n_owners") <= UNIQUE_TEXT_THRESHOLD * col("n_slot")
    is_on_most_pages = col("n_text") >= greatest(
        lit(3), CONSTANT_TEXT_THRESHOLD * col("n_slot")
    )
    is_constant = is_on_most_pages | (is_rotating & is_frequent)
    return (
        skewed_join(texts, unique_text_page_counts, _SLOT_KEY, "left")
        .groupBy(*_SLOT_KEY, "n_slot")
        .agg(
            collect_list(when(is_constant, col("text"))).alias("constants"),
            every(is_constant).alias("is_template"),
            F.min("region").alias("region"),
            F.max("repeats").alias("repeats"),
            F.sum(when(is_constant, 0).otherwise(col("weight"))).alias("weight"),
        )
        .selectExpr(*_SLOT_KEY, "struct(* EXCEPT (host, family)) AS facts")
    )


def _resolve_layout_wrappers(wrappers: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return ``(host, layout_hash, wrapper)``, pruning each JSON wrapper to the layout's slots."""
    wrappers = store(wrappers)
    prototypes = wrappers.where("prototype IS NOT NULL").select("host", "prototype")
    aligned = _align_to_prototypes(
        outlines.select("host", "layout").distinct(), prototypes
    )
    aligned = store(
        aligned.withColumn("layout_hash", xxhash64("layout")).drop("layout")
    )
    slot = explode(expr("array_union(slots, transform(slots, slot -> ~slot))")).alias(
        "slot"
    )
    layout_slots = aligned.select("host", "family", "layout_hash", slot)
    layout_stats = (
        skewed_join(layout_slots, wrappers.select(*_SLOT_KEY, "facts"), _SLOT_KEY)
        .groupBy("host", "layout_hash")
        .agg(sort_array(collect_list("facts")).alias("slots"))
    )
    wrapper = to_json(struct("prototype", "slots")).alias("wrapper")
    joined = aligned.drop("slots").join(layout_stats, ["host", "layout_hash"])
    return joined.select("host", "layout_hash", wrapper)


@dataclass(frozen=True)
class _Wrapper:
    """A family's prototype, template texts, mean text weight per region, and repeating regions."""

    prototype: Node
    constants: dict[int, frozenset[int]]
    amounts: dict[int, float]
    repeating: frozenset[int]

    def article(self, page: Page) -> list[Block]:
        """Return the non-template blocks in the page's main content region."""
        slots = align_layout(page.layout, self.prototype)
        blocks = [
            b for b in page.blocks if self._varies(_get_slot(b.element, slots), b.text)
        ]
        region_lengths = Counter()
        for block in [block for block in blocks if block.element.in_article] or blocks:
            region_lengths[_find_region(block.element)] += (
                len(block.text) - block.linked
            )
        if not region_lengths:
            return []
        regions_after_title = {
            _find_region(b.element)
            for a, b in pairwise(blocks)
            if a.element.tag == "h1"
        }

        def score_region(region: Element) -> tuple[float, int]:
            weight = self.amounts.get(slots[region.node], region_lengths[region])
            return (
                weight * (TITLE_BONUS if region in regions_after_title else 1),
                region_lengths[region],
            )

        main_region = max(region_lengths, key=score_region)
        article = _drop_link_heavy_blocks(_select_article_blocks(main_region, blocks))

        # Drop trailing repeated records. Unlike further article sections, they have no headings.
        while (
            article
            and (last_region := _find_region(article[-1].element)).label
            != main_region.label
        ):
            is_record = slots[
                last_region.node
            ] in self.repeating and last_region.tag in ("div", "article")
            if not is_record or any(
                child.tag in ("h1", "h2", "h3") for child in last_region.children
            ):
                break
            article.pop()
        return article

    def _varies(self, slot: int, text: str) -> bool:
        return (
            slot not in self.constants or stable_hash(text) not in self.constants[slot]
        )


def _find_text_container(element: Element) -> Element:
    """Return the element or its nearest ancestor, skipping prose elements that have no class."""
    while element.label in PROSE_TAGS:
        element = element.parent
    return element


def _get_slot(element: Element, slots: list[int]) -> int:
    """Return the slot of an element's text. All classless prose in a container shares one slot.

    A list or quotation found only in near-duplicates of one article is therefore evaluated against
    all articles.
    """
    container = _find_text_container(element)
    return slots[container.node] if container is element else ~slots[container.node]


def _find_region(element: Element) -> Element:
    """Return the region an element's text belongs to: its nearest non-prose container."""
    if element.label == "div" and not element.children and element.parent.parent:
        element = element.parent
    while element.tag in PROSE_TAGS:
        element = element.parent
    return element


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _select_article_blocks(region: Element, blocks: list[Block]) -> list[Block]:
    """Select the blocks of the article whose main text is in ``region``.

    Uses the enclosing ``article`` element if there is one. Otherwise uses the region, sibling
    sections with the same label, sibling paragraphs, and the preceding title.
    """
    article = next(
        (ancestor for ancestor in _iter_ancestors(region) if ancestor.tag == "article"),
        None,
    )
    roots = {article or region}
    if not article and region.parent and region.tag != "main":
        is_section = region.label not in ("div", "td")
        roots.update(
            sibling
            for sibling in region.parent.children
            if (is_section and sibling.label == region.label)
            or (region.parent.parent and sibling.tag in PROSE_TAGS)
        )
    selected_indices = [
        i
        for i, b in enumerate(blocks)
        if not roots.isdisjoint(_iter_ancestors(b.element))
    ]
    if all(blocks[i].element.tag != "h1" for i in selected_indices):
        title_indices = [
            i for i in range(selected_indices[0]) if blocks[i].element.tag == "h1"
        ]
        selected_indices = [
            i for i in title_indices[-1:] if not blocks[i].linked
        ] + selected_indices
    return [blocks[i] for i in selected_indices]


def _drop_link_heavy_blocks(blocks: list[Block]) -> list[Block]:
    """Drop lists and containers with high link density. Paragraphs are grouped by region."""

    def get_container(element: Element) -> Element:
        if element.tag == "p" or element.tag in HEADING_TAGS:
            return _find_region(element)
        return (
            element.parent if element.tag in ("li", "dt", "dd", "td", "th") else element
        )

    excess_link_chars = Counter()
    for block in blocks:
        excess_link_chars[
            get_container(block.element)
        ] += block.linked - LINK_DENSITY_THRESHOLD * len(block.text)
    return [
        block
        for block in blocks
        if excess_link_chars[get_container(block.element)] <= 0
    ]


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (Page(html.decode(errors="replace")) for html in as_bytes(htmls))


def _outline_batch(htmls: pa.Array) -> dict:
    """Return each page's layout and hashed blocks.

    A block's weight is its non-link character count divided by the number of records on the page
    with the same structure, such as comments, so many short records do not outweigh the article.
    """
    layouts, blocks = [], []
    for page in _parse_pages(htmls):
        node_counts = Counter(element.node for element in page.elements)
        layouts.append(_serialize_layout(page.layout))
        blocks.append([])
        for text, element, link_chars in page.blocks:
            region = _find_region(element)
            record = region if region.children else region.parent or region
            weight = (len(text) - link_chars) // node_counts[record.node]
            container = _find_text_container(element)
            layout_fields = (
                container.node,
                container is not element,
                region.node,
                node_counts[region.node] > 1,
            )
            blocks[-1].append(
                (*layout_fields, element.in_article, stable_hash(text), weight)
            )
    return {"layout": layouts, "blocks": blocks}


def _extract_layouts(htmls: pa.Array) -> pa.Array:
    return pa.array([_serialize_layout(page.layout) for page in _parse_pages(htmls)])


def _layout_features_batch(layouts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hash_layout_features(_deserialize_layout(layout))
            for layout in layouts.to_pylist()
        ]
    )


def _choose_prototype_batch(leaders: pa.Array, layouts: pa.Array) -> dict:
    """Choose each layout's first candidate above the similarity threshold, or else the nearest."""
    prototypes, is_similar = [], []
    for candidates_json, layout in zip(
        leaders.to_pylist(), map(_deserialize_layout, layouts.to_pylist())
    ):
        similarities = {}
        for candidate in json.loads(candidates_json):
            similarities[candidate] = layout_similarity(
                layout, _deserialize_layout(candidate)
            )
            if similarities[candidate] > LAYOUT_SIMILARITY_THRESHOLD:
                break
        prototypes.append(max(similarities, key=similarities.get))
        is_similar.append(similarities[prototypes[-1]] > LAYOUT_SIMILARITY_THRESHOLD)
    return {"prototype": prototypes, "is_alike": is_similar}


def _align_batch(layouts: pa.Array, prototypes: pa.Array) -> pa.Array:
    pairs = zip(layouts.to_pylist(), prototypes.to_pylist())
    return pa.array(
        [
            align_layout(_deserialize_layout(layout), _deserialize_layout(prototype))
            for layout, prototype in pairs
        ]
    )


def _extract_text_batch(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    articles = map(
        _Wrapper.article,
        map(_deserialize_wrapper, wrappers.to_pylist()),
        _parse_pages(htmls),
    )
    return pa.array([" ".join(block.text for block in article) for article in articles])


@lru_cache(maxsize=1024)
def _serialize_layout(layout: Node) -> str:
    return json.dumps(layout, separators=(",", ":"))


@lru_cache(maxsize=1024)
def _deserialize_layout(text: str) -> Node:
    def build_node(label: str, children: list) -> Node:
        return Node(label, tuple(build_node(*child) for child in children))

    return build_node(*json.loads(text))


@lru_cache(maxsize=1024)
def _deserialize_wrapper(text: str | None) -> _Wrapper:
    if text is None:
        return _Wrapper(Node("", ()), {}, {}, frozenset())
    fields = json.loads(text)
    slots = fields["slots"]
    slots_by_region = defaultdict(list)
    for slot in slots:
        if not slot["is_template"]:
            slots_by_region[slot["region"]].append(slot)
    return _Wrapper(
        _deserialize_layout(fields["prototype"]),
        {
            slot["slot"]: frozenset(slot["constants"])
            for slot in slots
            if slot["constants"]
        },
        {
            region: sum(slot["weight"] for slot in region_slots)
            / max(slot["n_slot"] for slot in region_slots)
            for region, region_slots in slots_by_region.items()
        },
        frozenset(slot["region"] for slot in slots if slot["repeats"]),
    )
