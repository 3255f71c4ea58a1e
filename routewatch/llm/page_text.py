"""Main text of web pages, with each site's template removed.

Every page is read as a tree. The hashes of its block elements are counted per host, and a
block that recurs on ``LEAST_SHARE`` of a host's pages, and on ``LEAST_PAGES`` at least, is
template and deleted, wherever on the page it stands. Pages with the same article count as
one, so an article published many times is not taken for template. What is left of the
article is its text: menus, footers, notices, adverts, forms and reader comments are also
left out by their tags and names, so that a site with few pages is read as well. Counting
combines rows before they are shuffled, so a host with most of the pages is no burden.

A null or empty page, and a page without text, gives an empty text. Pages without a host
in their url share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables
from routewatch.llm.page_tree import block_hashes, drop_blocks, page_text, parse
from routewatch.llm.shingles import chunks

LEAST_PAGES = 5
LEAST_SHARE = 0.5
#: Stands for the page itself among the hashes of its blocks.
PAGE = 0


def page_blocks(pages: DataFrame) -> DataFrame:
    """Per page of (host, html) and distinct block: host, a hash of the page's article, and the block's hash."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hosts, htmls = batch["host"].tolist(), batch["html"].tolist()
            for a, b in chunks(htmls):
                rows = []
                for host, html in zip(hosts[a:b], htmls[a:b]):
                    root = parse(html)
                    text = page_text(root).encode("utf-8", "replace")
                    article = int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)
                    rows += [(host, article, h) for h in {PAGE, *block_hashes(root).values()}]
                yield pd.DataFrame(rows, columns=["host", "article", "hash"])

    return pages.where("html is not null").select("host", "html").mapInPandas(found, "host string, article long, hash long")


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per host with a template: host and ``template``, the hashes of its blocks."""
    counts = tables.stored(page_blocks(pages).groupBy("host", "hash").agg(F.countDistinct("article").alias("pages"))
                           .where(F.col("pages") >= least_pages), "block_counts")
    sizes = counts.where(F.col("hash") == PAGE).select("host", F.col("pages").alias("of"))
    return tables.stored(counts.where(F.col("hash") != PAGE).join(sizes, "host").where(F.col("pages") >= least_share * F.col("of"))
                         .groupBy("host").agg(F.collect_list("hash").alias("template")), "site_templates")


def main_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per row of (page_id, url, html): page_id, url and ``text``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        out = []
        for page, hashes in zip(html, template):
            root = parse(page or "")
            if hashes is not None:
                drop_blocks(root, set(hashes))
            out.append(page_text(root))
        return pd.Series(out, dtype=object)

    rows = pages.join(site_templates(pages, least_pages, least_share), "host", "left")
    return rows.select("page_id", "url", text("html", "template").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return main_text(tables.read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
