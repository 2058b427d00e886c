"""Extract the main text of web pages by inferring each host's template from all its pages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.frames import (
    Columns,
    annotate,
    map_rows,
    sanitize_text,
    alias_passthrough_columns,
    create_work_session,
)
from ledgerweave.llm.markup import CONTAINER_TAGS, Page, parse_page, hash_token
from ledgerweave.llm.templates import (
    ROOT,
    TEXT_TAG,
    Template,
    Token,
    infer_template,
    select_main_text,
    select_slot_blocks,
)
from ledgerweave.plans.iteration import union_all
from ledgerweave.plans.lookup import Lookup
from ledgerweave.plans.sessions import bind_to_session
from ledgerweave.plans.storage import store, store_with_cleanup

PAGE_TOKENS_SCHEMA = (
    "host string, page long, variant long, outline array<long>, "
    "tokens array<struct<token long, parent long, tag string, prose int, times int>>"
)
TEMPLATE_SCHEMA = (
    "host string, fixed array<long>, records array<long>, regions array<long>, "
    "slots array<long>, weights array<float>"
)
EXTRACTED_SCHEMA = "markup string, text string, host string"
URL_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
EMPTY_TEMPLATE = Template(frozenset(), frozenset(), frozenset(), {})


def infer_templates(
    pages: DataFrame, min_support: float = 0.1, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer a template row for each host, and each of its rarer layouts, with at least two pages.

    Occurrence vectors are aggregated into fingerprints, so no task has to collect a host's pages.
    Only tokens on at least ``min_support`` of the pages are collected, which is bounded by the
    token count of ``1 / min_support`` average pages. Pages with prose in containers missing from
    the template are grouped as ``host/token`` by the missing container with the most prose.
    Inference repeats on each group as if it were a host until none remain, and each group inherits
    the boilerplate found earlier. Pages are deduplicated by article content, and pages without a
    host are ignored.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be a share above 0")
    projected = pages.select(_parse_host(url), sanitize_text(html)).dropna(
        subset="host"
    )
    projected = bind_to_session(create_work_session(pages.sparkSession), projected)

    def infer_levels() -> DataFrame:
        remaining = store(_deduplicate_pages(projected))
        levels = [store(_build_templates(remaining, min_support))]
        while not (
            remaining := store(_find_uncovered_pages(remaining, levels[-1]))
        ).isEmpty():
            levels.append(
                store(
                    _inherit_boilerplate(
                        _build_templates(remaining, min_support), levels[-1]
                    )
                )
            )
        return union_all(levels)

    return store_with_cleanup(pages.sparkSession, infer_levels)


def extract_main_text(
    pages: DataFrame, templates: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``: the article's blocks in page order, one per line.

    Character references are decoded and whitespace is collapsed. Pages with a null URL or no host
    template are extracted using only their own markup. Null or empty HTML and boilerplate-only
    pages produce an empty string. Templates are broadcast if their measured size allows;
    otherwise the join salts large hosts.
    """
    df, passthrough = alias_passthrough_columns(
        pages, [_parse_host(url), sanitize_text(html)], without=[html, "text"]
    )
    max_depth = (
        templates.select(F.max(F.regexp_count("host", F.lit("/")))).first()[0] or 0
    )
    template_lookup = Lookup(templates, "host")
    df = df.withColumnRenamed("text", "markup")
    df = df.withColumn("text", F.lit(None).cast("string"))
    for remaining_levels in range(max_depth, -1, -1):
        page = F.struct("markup", "text", *templates.columns).alias("page")
        joined = template_lookup.attach(df).select(page, *passthrough)
        extract = partial(_extract, last=not remaining_levels)
        df = annotate(
            joined, F.col("page"), EXTRACTED_SCHEMA, extract, without=["page"]
        )
        df = store(df) if remaining_levels else df
    return df.select(*passthrough, "text").toDF(*passthrough.values(), "text")


def _extract(cells: pa.StructArray, last: bool) -> Columns:
    """Extract main text. Uncovered pages keep their markup to retry with a layout template."""
    results = []
    for markup, text, host, *token_sets, slots, weights in zip(
        *map(pa.Array.to_pylist, cells.flatten())
    ):
        uncovered = []
        if markup is not None and slots is not None:
            page = parse_page(markup)
            template = Template(*map(frozenset, token_sets), dict(zip(slots, weights)))
            text = select_main_text(page, template)
            uncovered = (
                []
                if last
                else [
                    token
                    for token in _build_outline(page)
                    if token not in template.slots
                ]
            )
        elif text is None:
            text = select_main_text(parse_page(markup), EMPTY_TEMPLATE)
        results.append(
            (markup, text, f"{host}/{uncovered[0]}")
            if uncovered
            else (None, text, host)
        )
    return list(zip(*results))


def _parse_host(url: str) -> Column:
    host = F.regexp_extract(F.lower(sanitize_text(url)), URL_HOST_PATTERN, 1)
    return F.nullif(host, F.lit("")).alias("host")


def _tokenize_page(row: dict) -> Iterator[tuple]:
    elements, blocks = page = parse_page(row["text"])
    counts = Counter(
        (token, elements[parent].token, tag, 0) for token, tag, parent, *_ in elements
    )
    text_tokens = {
        token: (token, elements[parent].token, TEXT_TAG, prose)
        for token, _, parent, prose in blocks
    }
    counts.update(text_tokens[block.token] for block in blocks)
    content = "\n".join(
        block.text for block in select_slot_blocks(page, EMPTY_TEMPLATE)
    )
    tokens = [(*token, count) for token, count in counts.items()]
    yield row["host"], hash_token(content), hash_token(row["text"]), _build_outline(
        page
    ), tokens


def _build_outline(page: Page) -> list[int]:
    """Return containers with prose in their subtree, ordered by most prose, then outermost."""
    prose = Counter()
    parents = {elem.token: page.elements[elem.parent] for elem in page.elements[1:]}
    for block in page.blocks:
        prose[page.elements[block.box].token] += block.prose
    for token, parent in reversed(parents.items()):
        prose[parent.token] += prose[token]
    containers = dict.fromkeys(
        elem.token for elem in page.elements if elem.tag in CONTAINER_TAGS
    )
    return sorted(filter(prose.get, containers), key=prose.get, reverse=True)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    variants = map_rows(pages, PAGE_TOKENS_SCHEMA, _tokenize_page).groupBy(
        "host", "page"
    )
    first_variant = F.min_by(F.struct("outline", "tokens"), "variant").alias("first")
    return variants.agg(first_variant).select("host", "page", "first.*")


def _build_templates(pages: DataFrame, min_support: float) -> DataFrame:
    def build_template_row(row: dict) -> Iterator[tuple]:
        *token_sets, slots = infer_template(Token(**token) for token in row["tokens"])
        yield row["host"], *map(sorted, token_sets), list(slots), list(slots.values())

    frequent = _filter_frequent_tokens(
        store(_compute_token_statistics(pages)), min_support
    )
    tokens = F.sort_array(F.collect_list(F.struct(*Token._fields))).alias("tokens")
    return map_rows(
        frequent.groupBy("host").agg(tokens), TEMPLATE_SCHEMA, build_template_row
    )


def _find_uncovered_pages(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return pages with a container missing from their template, with the layout key as host."""
    slot_lookup = Lookup(templates.select("host", "slots"), "host", cut=store)
    missing_token = F.get(F.array_except("outline", "slots"), 0)
    uncovered = slot_lookup.attach(pages, how="inner").filter(missing_token.isNotNull())
    return uncovered.withColumn(
        "host", F.concat_ws("/", "host", missing_token.cast("string"))
    ).drop("slots")


def _inherit_boilerplate(layouts: DataFrame, parent_templates: DataFrame) -> DataFrame:
    """Merge in the parent templates' boilerplate, which a layout's few pages may not reveal."""
    boilerplate = Lookup(
        parent_templates.select("host", "fixed", "records"), "host", cut=store
    )
    layouts = store(layouts).withColumn(
        "wider", F.regexp_replace("host", "/[^/]*$", "")
    )
    joined = boilerplate.attach(
        layouts, "wider", wider_fixed="fixed", wider_records="records"
    )
    merged = {name: F.array_union(name, f"wider_{name}") for name in boilerplate.values}
    return joined.withColumns(merged).select(*parent_templates.columns)


def _compute_token_statistics(pages: DataFrame) -> DataFrame:
    """Aggregate the occurrence fingerprint, page count and block prose per host and token."""
    tokens = pages.select("host", "page", F.inline("tokens"))
    return tokens.groupBy("host", "token", "parent", "tag").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        (F.min("times") == F.max("times")).alias("regular"),
        F.sum(F.col("prose").cast("long") * F.col("times")).alias("prose"),
        F.max("prose").cast("long").alias("fresh"),
    )


def _filter_frequent_tokens(tokens: DataFrame, min_support: float) -> DataFrame:
    """Keep tokens that meet ``min_support``, summing each element's prose over its child blocks."""
    repeated = tokens.filter("pages > 1")
    page_counts = repeated.filter(F.col("token") == ROOT).selectExpr(
        "host", "pages AS host_pages"
    )
    frequent = repeated.join(page_counts, "host").filter(
        f"pages >= {min_support} * host_pages"
    )
    slots = tokens.filter(F.col("tag") == TEXT_TAG).groupBy(
        "host", F.col("parent").alias("token")
    )
    slots = slots.agg(
        F.sum("prose").alias("slot_prose"), F.sum("fresh").alias("slot_fresh")
    )
    coalesced = {name: F.coalesce(f"slot_{name}", name) for name in ("prose", "fresh")}
    return frequent.join(slots, ["host", "token"], "left").withColumns(coalesced)
