"""Extract the main text of web pages by removing each site's template boilerplate.

Every block element's subtree is hashed, Spark counts distinct pages per host and hash, and a second
pass removes the recurring subtrees. Only hashes are shuffled for the count. Each page is joined
with only its own recurring subtrees, so row size does not grow with the size of the host.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import to_struct_array, from_list_array
from castgraph.llm.article import article_text, find_unclassified_subtrees
from castgraph.llm.html_tree import Page
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, text_udf
from castgraph.operators.joins import ReusableJoinTable, broadcast_if_small
from castgraph.workspace import Stage

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_OUTLINE_SCHEMA = "content BIGINT, undecided ARRAY<BIGINT>, chrome ARRAY<BIGINT>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree is recurring if it appears on at least ``min_pages`` of a host's pages, regardless of
    host size. If it also reaches ``min_fixed_pages`` and ``min_fixed_share``, it is fixed and is
    removed even when it appears between an article's paragraphs.
    """

    min_pages: int = 2
    min_fixed_pages: int = 5
    min_fixed_share: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text contains the article's blocks in
    page order, one per line. Pages with the same host and content are counted once, so duplicates
    are not mistaken for boilerplate. If ``url`` is null or has no host, only the page's own markup
    is used. Null or empty ``html`` yields empty text, malformed markup is parsed roughly as in a
    browser, and null ids are passed through.
    """
    host = F.xxhash64(
        F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    )
    keyed_pages = pages.select(
        "page_id", "url", sanitise_text("html"), host.alias("host")
    )
    # Include the id and URL in the join key so that duplicate pages do not skew a single task.
    keyed_pages = keyed_pages.withColumn(
        "key", F.struct("page_id", F.xxhash64("url", "html").alias("source"))
    )
    templates = _detect_page_templates(keyed_pages, thresholds)
    template_lookup = broadcast_if_small(templates.rows, templates.metrics["size"] or 0)
    joined = keyed_pages.join(template_lookup, "key", "left")
    recurring, fixed = (F.coalesce(name, F.array()) for name in ("recurring", "fixed"))
    text = text_udf(_extract_articles, "STRING")("html", recurring, fixed).alias("text")
    extracted = joined.select("page_id", "url", text)
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def _detect_page_templates(pages: DataFrame, thresholds: TemplateThresholds) -> Stage:
    """Find the ``recurring`` subtrees, if any, and their ``fixed`` subset for each page ``key``."""
    outline = text_udf(_build_outlines, _OUTLINE_SCHEMA)("html").alias("page")
    outlines = materialise_and_free_shuffles(
        pages.select("key", "host", outline).select("key", "host", "page.*")
    )
    recurring = _find_recurring_subtrees(outlines.rows, thresholds)
    unclassified = _explode_subtrees(outlines.rows, F.col("undecided"))
    subtrees_by_page = (
        ReusableJoinTable(unclassified.select("key", "subtree", "id"), "id")
        .join(recurring.rows, recurring.count)
        .groupBy("key")
        .agg(
            F.collect_set("subtree").alias("recurring"),
            F.collect_set(F.when(F.col("is_fixed"), F.col("subtree"))).alias("fixed"),
        )
    )
    templates = materialise_and_free_shuffles(
        subtrees_by_page, size=F.sum(F.size("recurring") + 1)
    )
    for stage in (outlines, recurring):
        stage.discard()
    return templates


def _explode_subtrees(outlines: DataFrame, digests: Column) -> DataFrame:
    """Explode pages that have a host to one row per ``subtree``, with a host-subtree hash ``id``."""
    return (
        outlines.where(F.col("host") != F.xxhash64(F.lit(None)))
        .select("key", "host", "content", F.explode(digests).alias("subtree"))
        .withColumn("id", F.xxhash64("host", "subtree"))
    )


def _find_recurring_subtrees(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> Stage:
    """Return the ``id`` and ``is_fixed`` flag of each subtree that recurs within its host."""
    distinct_pages = F.count_distinct("content")
    host_sizes = materialise_and_free_shuffles(
        outlines.groupBy("host").agg(distinct_pages.alias("size"))
    )
    # Also count subtrees that the markup flags as boilerplate: other pages may have them unmarked.
    subtrees = _explode_subtrees(outlines, F.concat("undecided", "chrome"))
    counts = subtrees.groupBy("host", "id").agg(distinct_pages.alias("pages"))
    page_count = F.col("pages")
    host_size = F.col("size")
    repeated = materialise_and_free_shuffles(
        counts.where(page_count >= thresholds.min_pages)
    )
    is_fixed = (page_count >= thresholds.min_fixed_pages) & (
        page_count >= thresholds.min_fixed_share * host_size
    )
    recurring = materialise_and_free_shuffles(
        ReusableJoinTable(repeated.rows, "host")
        .join(host_sizes.rows, host_sizes.count)
        .select("id", is_fixed.alias("is_fixed"))
    )
    for stage in (host_sizes, repeated):
        stage.discard()
    return recurring


def _build_outlines(sources: pa.Array) -> pa.Array:
    content_hashes = []
    unclassified = []
    boilerplate = []
    for page in map(Page, sources.to_pylist()):
        content_hashes.append(
            xxhash.xxh3_64_intdigest(article_text(page).encode()) >> 1
        )
        digests = find_unclassified_subtrees(page)
        unclassified.append(list(digests))
        boilerplate.append(
            list({element.digest for element in page.elements[1:]} - digests)
        )
    return to_struct_array(
        content=pa.array(content_hashes, pa.int64()),
        undecided=pa.array(unclassified, pa.list_(pa.int64())),
        chrome=pa.array(boilerplate, pa.list_(pa.int64())),
    )


def _extract_articles(
    sources: pa.Array, recurring: pa.Array, fixed: pa.Array
) -> pa.Array:
    pages = map(Page, sources.to_pylist())
    return pa.array(
        map(article_text, pages, _to_sets(recurring), _to_sets(fixed)), pa.string()
    )


def _to_sets(list_array: pa.Array) -> Iterator[set[int]]:
    values, offsets = from_list_array(list_array)
    return (
        set(values[start:stop].tolist()) for start, stop in itertools.pairwise(offsets)
    )
