"""Extract the main text of web pages with a block labeller trained on the spot.

The labeller learns from pages laid out here from a bounded sample of the
table's own text: an article in one of many containers among menus, banners,
notices, adverts, forms, sidebars, comments and footers, each block marked.  The
wording of both kinds comes from the same sample, so only layout and context
tell them apart.  The trained weights (some tens of KB) then go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.block_labeller import BlockLabeller
from fxloom.llm.html_blocks import blocks
from fxloom.sources.tables import read_table

SAMPLE_PAGES = 200
TRAINING_PAGES = 1_200
PAGES_PER_STEP = 500

# Where articles stand, as opening tags from the outside in.
ARTICLES = ["article", "main", "main|article", 'div class="content"', 'div id="main"|article', 'div class="post body"',
            'div class="article text"', 'section class="story"', 'div class="entry content"', 'div id="content"|div class="text"']
# What surrounds them; some of it also stands inside articles.
AROUND = ["nav|ul|li|a", 'div class="menu"|ul|li|a', "header|p", 'div class="header"', 'div id="header"|h1', 'div class="ad"',
          'div class="advert"', 'div class="ads banner"', 'div class="sponsored promo"', "aside|p", 'aside class="sidebar"|ul|li|a',
          'div class="sidebar"|p', 'div id="sidebar"|div', 'div class="cookie notice"|p', 'div class="notice"', 'div class="consent banner"|p',
          'div class="newsletter"|form|label', "form|p", 'form class="search"|label', 'div class="login"|form|button', "footer", "footer|p",
          'div class="footer"|p', 'div id="footer"|ul|li|a', 'div class="comments"|p', 'section id="comments"|div class="comment"|p',
          'section class="comments"|article class="comment"|p', 'ol class="comment list"|li|p', 'div class="related"|ul|li|a',
          'div class="share social"|a', 'div class="breadcrumb"|a', 'div class="popup"|p', "dialog|p", 'div class="disclaimer"|p']
PARTS = ["p", "p", "p", "p", "h1", "h2", "h3", "li", "blockquote|p", "pre", "table|tr|td", "figcaption", "div"]


def _wrapped(path: str, inner: str, mark: str = "") -> str:
    tags = path.split("|")
    opened = "".join(f"<{tag}{mark if not i else ''}>" for i, tag in enumerate(tags))
    return opened + inner + "".join(f"</{tag.split()[0]}>" for tag in reversed(tags))


def training_page(texts: list[str], draw: np.random.Generator) -> str:
    """A page laid out at random from given texts, its blocks marked by data-keep."""
    pick = lambda options: options[draw.integers(len(options))]

    def surroundings(least: int, most: int) -> list[str]:
        made = []
        for path in (pick(AROUND) for _ in range(draw.integers(least, most))):
            inner = [escape(pick(texts)[:int(draw.choice([12, 40, 200, 1000]))]) for _ in range(draw.integers(1, 5))]
            head, _, leaf = path.rpartition("|")
            made.append(_wrapped(head, "".join(_wrapped(leaf, t) for t in inner), ' data-keep="0"') if head
                        else _wrapped(path, inner[0], ' data-keep="0"'))
        return made
    article = [_wrapped(pick(PARTS), escape(pick(texts)[:int(draw.choice([8, 60, 400, 3000]))])) for _ in range(draw.integers(1, 14))]
    for extra in surroundings(0, 3) if draw.random() < 0.4 else []:
        article.insert(draw.integers(len(article) + 1), extra)
    body = [*surroundings(0, 5), _wrapped(pick(ARTICLES), "".join(article), ' data-keep="1"'), *surroundings(0, 5)]
    return f"<html><head><title>{escape(pick(texts)[:60])}</title></head><body>{''.join(body)}</body></html>"


def train_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, training_pages: int = TRAINING_PAGES) -> BlockLabeller:
    """Train on texts of the `sample_pages` pages with the smallest ids; an empty table trains on a stand-in text.

    The ids are chosen first, so that only the sample's own pages leave their tasks; of
    pages that share an id, some are taken."""
    filled = pages.where("html is not null").select("page_id", "html")
    ids = [row[0] for row in filled.select("page_id").orderBy("page_id").limit(sample_pages).collect()]
    chosen = F.col("page_id").isin([i for i in ids if i is not None]) | (F.col("page_id").isNull() & F.lit(None in ids))
    sample = sorted(filled.where(chosen).limit(sample_pages).collect(), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    texts = [b.text for row in sample for b in blocks(row["html"])]
    draw = np.random.default_rng(3)
    made = [blocks(training_page(texts or ["Some text."], draw)) for _ in range(training_pages)]
    return BlockLabeller().train(made)


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url and text of every page: its article blocks in order, joined by line feeds.

    Null or empty pages, and pages without an article, give an empty text.
    Rows are read one by one, so repeated rows each get their text."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_PER_STEP):
                part = batch.iloc[at:at + PAGES_PER_STEP]
                parsed = [blocks(html) if html else [] for html in part["html"]]
                texts = ["\n".join(b.text for b, keep in zip(page, kept) if keep)
                         for page, kept in zip(parsed, labeller.label(parsed))]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts})
    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_text(pages, train_labeller(pages)).select("*", F.char_length("text").cast("long").alias("n_chars"))
