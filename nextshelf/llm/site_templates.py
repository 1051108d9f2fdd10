"""Extract the main text of web pages by removing each host's shared template.

The first pass hashes the element subtrees of every page and counts the pages per host that contain
each one, shuffling only the hashes. The second pass removes the recurring subtrees. Boilerplate
that varies between pages, such as adverts and comments, is detected with markup heuristics, which
also cover hosts with too few pages to infer a template.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nextshelf.llm.frames import (
    make_batched_udf,
    run_with_scratch_cleanup,
    to_valid_utf8,
    with_struct_fields,
    join_lookup,
)
from nextshelf.llm.html_blocks import (
    DOUBTFUL,
    FRAME,
    IN_ARTICLE,
    TextBlock,
    ParsedPage,
    Subtree,
)
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import materialize

HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Minimum text length for an element that looks like boilerplate to be treated as the article.
MIN_ARTICLE_CHARS = 100


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for detecting template subtrees. Pages with the same main text count once.

    Attributes:
        min_pages: minimum number of pages that must contain the subtree.
        min_share: minimum fraction of the host's pages that must contain the subtree.
        article_pages: additional page count threshold inside an ``article`` element, where
            repeated text may be real content.
        article_share: additional page fraction threshold inside an ``article`` element.
    """

    min_pages: int = 3
    min_share: float = 0.4
    article_pages: int = 5
    article_share: float = 0.8


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Add ``text``, extracted from the full ``html``, and ``n_template_blocks``, the count removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a blank
    line. A null or empty page yields an empty string. No template applies to a page whose ``url``
    is null or has no host. Duplicate rows and pages count once, but all receive their text.
    Thresholds are inclusive. Empty input yields empty output, and existing columns with the same
    names as the output columns are overwritten.
    """
    return remove_templates(pages, find_templates(pages, settings))


def find_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``host, recurring, constant``: the host hash and subtree hashes of each template.

    The ``constant`` subtrees are removed even inside an article. Regardless of the page count,
    each list's length is bounded by the host's mean subtrees per page divided by ``min_share``.
    """

    def build_templates() -> DataFrame:
        pages_with_host = pages.select(
            _host_hash().alias("host"), to_valid_utf8("html").alias("html")
        ).dropna()
        hashed = with_struct_fields(
            pages_with_host,
            make_batched_udf(_hash_pages, "story bigint, keys array<bigint>")("html"),
        )
        unique_pages = materialize(
            hashed.groupBy("host", "story").agg(F.min("keys").alias("keys"))
        )
        host_counts = unique_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
        subtree_counts = (
            unique_pages.select("host", F.explode("keys").alias("key"))
            .groupBy("host", "key")
            .agg(F.count("*").alias("pages"))
            .filter(F.col("pages") >= settings.min_pages)
        )
        share = F.col("pages") / F.col("host_pages")
        is_constant = (F.col("pages") >= settings.article_pages) & (
            share >= settings.article_share
        )
        return (
            lookup(subtree_counts, host_counts, HotKeys(unique_pages, "host"))
            .filter(share >= settings.min_share)
            .groupBy("host")
            .agg(
                F.collect_list("key").alias("recurring"),
                F.collect_list(F.when(is_constant, F.col("key"))).alias("constant"),
            )
        )

    return run_with_scratch_cleanup(pages.sparkSession, build_templates)


def remove_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Like ``extract_main_text``, but use precomputed templates, possibly from other pages."""
    pages, template_col = join_lookup(pages, templates, {"host": _host_hash()})
    extract_udf = make_batched_udf(
        _extract_batch, "text string, n_template_blocks bigint"
    )
    result = extract_udf(
        to_valid_utf8("html"),
        F.col(template_col)["recurring"],
        F.col(template_col)["constant"],
    )
    return with_struct_fields(pages, result).drop(template_col)


def _host_hash() -> Column:
    hostname = F.lower(F.regexp_extract(to_valid_utf8("url"), HOST_PATTERN, 1))
    return F.when(hostname != "", F.xxhash64(hostname))


def _hash_pages(htmls: pa.Array) -> tuple[list[int], list[list[int]]]:
    text_hashes, subtree_hashes = [], []
    for page in map(ParsedPage, htmls.to_pylist()):
        text_hashes.append(xxh3_64_intdigest(_extract_page_text(page)[0].encode()) >> 1)
        subtree_hashes.append(sorted({subtree.key for subtree in page.subtrees}))
    return text_hashes, subtree_hashes


def _extract_batch(htmls: pa.Array, recurring: pa.Array, constant: pa.Array) -> tuple:
    rows = zip(htmls.to_pylist(), recurring.to_pylist(), constant.to_pylist())
    results = [
        _extract_page_text(
            ParsedPage(html), set(recurring_keys or ()), set(constant_keys or ())
        )
        for html, recurring_keys, constant_keys in rows
    ]
    return tuple(zip(*results))


def _extract_page_text(
    page: ParsedPage, recurring: Collection[int] = (), constant: Collection[int] = ()
) -> tuple[str, int]:
    is_boilerplate = _find_boilerplate_blocks(page)
    is_recurring = _count_covering_subtrees(
        page, (tree for tree in page.subtrees if tree.key in recurring)
    )
    is_constant = _count_covering_subtrees(
        page, (tree for tree in page.subtrees if tree.key in constant)
    )
    content_blocks: list[TextBlock] = []
    n_template_blocks = 0
    for i, block in enumerate(page.blocks):
        if is_constant[i] if block.zone == IN_ARTICLE else is_recurring[i]:
            n_template_blocks += 1
        elif not is_boilerplate[i] and (block.zone == IN_ARTICLE or not block.is_link):
            content_blocks.append(block)
    best_zone = max((block.zone for block in content_blocks), default=None)
    return (
        "\n\n".join(block.text for block in content_blocks if block.zone == best_zone),
        n_template_blocks,
    )


def _find_boilerplate_blocks(page: ParsedPage) -> list[int]:
    """Flag boilerplate blocks. An ambiguous element is kept if it contains most of the prose."""
    boilerplate = [tree for tree in page.subtrees if tree.mark == FRAME]
    if ambiguous := [tree for tree in page.subtrees if tree.mark == DOUBTFUL]:
        blocks = zip(page.blocks, _count_covering_subtrees(page, boilerplate))
        prose_lengths = (
            0 if is_boilerplate or block.is_link else len(block.text)
            for block, is_boilerplate in blocks
        )
        prefix_sums = list(accumulate(prose_lengths, initial=0))
        min_chars = max(MIN_ARTICLE_CHARS, prefix_sums[-1] // 2 + 1)
        boilerplate += [
            tree
            for tree in ambiguous
            if prefix_sums[tree.stop] - prefix_sums[tree.start] < min_chars
        ]
    return _count_covering_subtrees(page, boilerplate)


def _count_covering_subtrees(
    page: ParsedPage, subtrees: Iterable[Subtree]
) -> list[int]:
    """Count the subtrees that contain each block."""
    deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        deltas[subtree.start] += 1
        deltas[subtree.stop] -= 1
    return list(accumulate(deltas))
