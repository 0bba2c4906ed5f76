"""Extract the main text of web pages by detecting and removing each site's template.

Every element subtree is hashed by its content and by its DOM path, and Spark counts how many of a
host's pages contain each hash. Subtrees that recur on many pages form the site's template and are
removed. Content hashes detect verbatim repeats. Path hashes detect menus, adverts and comments
whose text varies, while preserving the content container: the path with the title and most of the
host's text. Where recurrence is not enough, as on a host with two pages, markup heuristics apply.

Sections of a site can look quite different, so hashes are also counted per layout: the group of a
host's pages whose titles have the same DOM paths.

Pages are parsed twice so that only hashes are shuffled for the counts. A template subtree must
occur on more than a fixed fraction of the pages of its host or layout, so the size of a host's
template grows with its number of layouts rather than its number of pages.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_digest

from mailtrail.llm.columns import null_to_empty, unique_column_names, url_host
from mailtrail.llm.html_outline import PROSE_TAGS, Outline, Subtree
from mailtrail.llm.workers import prepare_workers
from mailtrail.scale.joins import join_skewed
from mailtrail.sources.folders import materialize

_MAX_LINK_DENSITY = 0.8
_SUBTREE_HASH_TYPE = pa.struct(
    {"digest": pa.int64(), "prose": pa.bool_(), "chars": pa.int64()}
)
_HASHED_PAGE_TYPE = pa.struct(
    {
        "content": pa.int64(),
        "layout": pa.int64(),
        "chars": pa.int64(),
        "subtrees": pa.list_(_SUBTREE_HASH_TYPE),
    }
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree must occur on at least `min_pages`, and on more than `share`, of a host's pages.
    Paragraphs and headings inside a marked-up article must meet the stricter `prose_*` thresholds.
    Pages are deduplicated by article text, so an article served under many URLs is not mistaken for
    a template. Outside the article, the thresholds may instead be met within a single layout, where
    exact repeats only need to meet the `verbatim_*` thresholds.
    """

    min_pages: int = 3
    share: float = 0.5
    prose_min_pages: int = 10
    prose_share: float = 0.8
    verbatim_min_pages: int = 10
    verbatim_share: float = 0.05


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add a `text` column with the article's blocks, one per line, to rows with `url` and `html`.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML
    gives an empty string, and there is no page size limit. Pages without a host have no template.
    Duplicate rows are preserved, and an existing `text` column is overwritten.
    Empty input gives an empty result.
    """
    host_col, *template_cols = unique_column_names(pages, "host", "template", "stories")
    templates_df = materialize(
        detect_site_templates(pages, thresholds), "templates"
    ).toDF(host_col, *template_cols)

    @F.arrow_udf("string")
    def extract_text(
        htmls: pa.Array, digests: pa.Array, content_paths: pa.Array
    ) -> pa.Array:
        texts = [
            extract_page_text(
                Outline(html), *(set(hashes.as_py() or ()) for hashes in hash_lists)
            )
            for html, *hash_lists in zip(htmls.to_pylist(), digests, content_paths)
        ]
        return pa.array(texts, pa.string())

    joined_df = pages.withColumn(host_col, url_host("url")).join(
        templates_df, host_col, "left"
    )
    return joined_df.withColumn(
        "text", extract_text(_html_as_valid_utf8(), *template_cols)
    ).drop(host_col, *template_cols)


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `(host, digests, stories)` for each host that has a template.

    `digests` lists the recurring hashes, and `stories` the path hashes among them that contain most
    of the text. Layout-specific hashes are XORed with the layout hash.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf(from_arrow_type(_HASHED_PAGE_TYPE))
    def hash_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_page(Outline(html)) for html in htmls.to_pylist()], _HASHED_PAGE_TYPE
        )

    with_host_df = pages.select(url_host("url").alias("host"), "html").where(
        F.col("host") != ""
    )
    parsed_df = with_host_df.select(
        "host", hash_pages(_html_as_valid_utf8()).alias("page")
    )
    hashed_df = materialize(parsed_df.select("host", "page.*"), "subtrees")

    page_count = F.col("pages")
    total_pages = F.col("all_pages")
    meets_min_pages = page_count >= _when_prose(
        thresholds.prose_min_pages, thresholds.min_pages
    )
    is_frequent = meets_min_pages & (
        page_count > _when_prose(thresholds.prose_share, thresholds.share) * total_pages
    )
    is_verbatim = (F.col("chars") == 0) & (page_count >= thresholds.verbatim_min_pages)
    non_prose_df = hashed_df.withColumn(
        "subtrees", F.filter("subtrees", lambda subtree: ~subtree["prose"])
    )
    layout_templates_df = (
        _aggregate_hash_counts(
            non_prose_df, ["host", "layout"], meets_min_pages | is_verbatim
        )
        .where(
            is_frequent
            | (is_verbatim & (page_count > thresholds.verbatim_share * total_pages))
        )
        .withColumn("digest", F.col("digest").bitwiseXOR(F.col("layout")))
    )
    content_path = F.when(2 * F.col("chars") > F.col("all_chars"), F.col("digest"))
    return (
        _aggregate_hash_counts(hashed_df, ["host"], meets_min_pages)
        .where(is_frequent)
        .unionByName(layout_templates_df.drop("layout"))
        .groupBy("host")
        .agg(
            F.collect_list("digest").alias("digests"),
            F.collect_list(content_path).alias("stories"),
        )
    )


def extract_page_text(
    page: Outline, template: Collection[int] = (), content_paths: Collection[int] = ()
) -> str:
    """Return the text without template and boilerplate, limited to the marked-up article, if any."""
    return "\n".join(
        page.blocks[i] for i in _select_content_blocks(page, template, content_paths)
    )


def _aggregate_hash_counts(
    hashed_df: DataFrame, group_cols: list[str], condition: Column
) -> DataFrame:
    """Return `pages` and `chars` per hash meeting `condition`, with its group's `all_pages` and `all_chars`."""
    # Distinct counts first shuffle by page as well, which reduces skew from a hot host or subtree.
    distinct_pages = F.count_distinct("content")
    chars = F.sum("chars")
    totals_df = hashed_df.groupBy(*group_cols).agg(
        distinct_pages.alias("all_pages"), chars.alias("all_chars")
    )
    counts_df = (
        hashed_df.select(*group_cols, "content", F.inline("subtrees"))
        .groupBy(*group_cols, "digest", "prose")
        .agg(distinct_pages.alias("pages"), chars.alias("chars"))
    )
    return join_skewed(counts_df.where(condition), totals_df, group_cols)


def _select_content_blocks(
    page: Outline, template: Collection[int] = (), content_paths: Collection[int] = ()
) -> list[int]:
    excluded = [
        s for s in page.subtrees if s.digest in template or _is_boilerplate(s, page)
    ]
    excluded += [
        s
        for s in _find_subtrees_outside_content(page, content_paths)
        if s.place in template
    ]
    excluded += (
        _find_layout_template_subtrees(page, template, content_paths)
        if template
        else []
    )
    block_indices = [
        i
        for i, coverage in enumerate(_count_block_coverage(page, excluded))
        if not coverage
    ]
    for role in ("main", "article"):
        role_coverage = _count_block_coverage(
            page, (subtree for subtree in page.subtrees if subtree.role == role)
        )
        block_indices = [i for i in block_indices if role_coverage[i]] or block_indices
    return block_indices


def _find_layout_template_subtrees(
    page: Outline, template: Collection[int], content_paths: Collection[int]
) -> list[Subtree]:
    """Return the subtrees that recur within this layout, except titles and main content paragraphs."""
    layout_hash = _hash_layout(page)
    content_paths = {
        s.place
        for s in _find_title_ancestors(page)
        if s.place ^ layout_hash in content_paths
    }
    recurring_hashes = {
        h
        for s in page.subtrees
        for h in (s.digest, s.place)
        if h ^ layout_hash in template
    }
    peripheral = [
        s
        for s in _find_subtrees_outside_content(page, content_paths)
        if recurring_hashes & {s.digest, s.place}
    ]
    candidates = (s for s in page.subtrees if not s.in_article and not s.has_title)
    repeated = [
        s
        for s in candidates
        if s.digest in recurring_hashes and not (content_paths and s.tag in PROSE_TAGS)
    ]
    # A mostly repeated page with no unique title is a near-duplicate article, so keep its text.
    if all(s.digest in recurring_hashes for s in page.subtrees if s.tag == "h1"):
        boilerplate = peripheral + [
            s for s in page.subtrees if _is_boilerplate(s, page)
        ]
        if 2 * _count_chars_outside(
            page, boilerplate + repeated
        ) < _count_chars_outside(page, boilerplate):
            return peripheral
    return peripheral + repeated


def _count_chars_outside(page: Outline, subtrees: Iterable[Subtree]) -> int:
    return sum(
        len(text)
        for text, coverage in zip(page.blocks, _count_block_coverage(page, subtrees))
        if not coverage
    )


def _hash_layout(page: Outline) -> int:
    title_paths = sorted(
        {subtree.place for subtree in page.subtrees if subtree.has_title}
    )
    return int.from_bytes(xxh64_digest(repr(title_paths).encode()), signed=True)


def _html_as_valid_utf8() -> Column:
    """Return `html` as valid UTF-8, since crawled pages may contain bytes Python cannot decode."""
    return F.make_valid_utf8(null_to_empty("html"))


def _when_prose(prose_value: float, default: float) -> Column:
    return F.when(F.col("prose"), prose_value).otherwise(default)


def _hash_page(page: Outline) -> tuple[int, int, int, list[tuple[int, bool, int]]]:
    """Compute the page's distinct hashes. Each path hash includes the character count at that path."""
    content_hash = int.from_bytes(
        xxh64_digest(_get_dedup_text(page).encode()), signed=True
    )
    digests = {
        (s.digest, s.in_article and s.tag in PROSE_TAGS, 0) for s in page.subtrees
    }
    chars_by_path = Counter()
    for subtree in page.subtrees:
        chars_by_path[subtree.place] += subtree.chars
    hashes = [
        *digests,
        *((path, False, chars) for path, chars in chars_by_path.items()),
    ]
    return content_hash, _hash_layout(page), page.chars, hashes


def _get_dedup_text(page: Outline) -> str:
    """Return the text used to deduplicate articles before the template is known, even if adverts vary."""
    block_indices = _select_content_blocks(page)
    if container := next(
        (s for s in _find_title_ancestors(page) if 2 * s.chars > page.chars), None
    ):
        block_indices = [
            i for i in block_indices if container.start <= i < container.end
        ] or block_indices
    return "\n".join(page.blocks[i] for i in block_indices)


def _find_title_ancestors(page: Outline) -> list[Subtree]:
    """Return the containers that enclose a title, innermost first."""
    return [s for s in page.subtrees if s.has_title and s.tag not in PROSE_TAGS]


def _find_subtrees_outside_content(
    page: Outline, content_paths: Collection[int]
) -> list[Subtree]:
    """Return the subtrees that overlap neither the content container nor a marked-up article.

    The result is empty if the page has no content container.
    """
    content_path = next(
        (s.place for s in _find_title_ancestors(page) if s.place in content_paths), None
    )
    if content_path is None:
        return []
    coverage = _count_block_coverage(
        page, (s for s in page.subtrees if s.place == content_path or s.in_article)
    )
    prefix_sums = [0, *accumulate(coverage)]
    return [s for s in page.subtrees if prefix_sums[s.start] == prefix_sums[s.end]]


def _is_boilerplate(subtree: Subtree, page: Outline) -> bool:
    """Check whether a subtree is boilerplate, based on its role and link density.

    A wrapper that contains the title and most of the text, such as `has-sidebar`, is exempt.
    """
    if subtree.role == "clutter":
        return not (subtree.has_title and 2 * subtree.chars > page.chars)
    is_link_dense = subtree.link_chars > _MAX_LINK_DENSITY * subtree.chars
    return is_link_dense and not subtree.in_article and not subtree.has_title


def _count_block_coverage(page: Outline, subtrees: Iterable[Subtree]) -> list[int]:
    """Count, for each block, how many of the subtrees contain it."""
    deltas = [0] * (len(page.blocks) + 1)
    for subtree in subtrees:
        deltas[subtree.start] += 1
        deltas[subtree.end] -= 1
    return list(accumulate(deltas[:-1]))
