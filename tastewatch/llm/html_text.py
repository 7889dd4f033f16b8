"""Extract the main text of web pages using text-to-tag ratios, in a single pass without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.llm.documents import repartition_small_input
from tastewatch.llm.kernels.content import extract_batches


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length in code points, ``n_chars``.

    The text contains the article's blocks in page order, one per line, with character references decoded and whitespace
    collapsed to single spaces. Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader
    comments are removed. Pages with only boilerplate, or with null HTML, produce an empty string.

    Each row is processed independently and in full, even if long, malformed or duplicated. Other columns are passed
    through, but existing ``text`` or ``n_chars`` columns are overwritten. Empty input produces an empty result.
    """
    passthrough_cols = F.struct("*").withField("text", F.lit("")).dropFields("html")
    html_df = repartition_small_input(pages).select(
        passthrough_cols.alias("row"), F.coalesce("html", F.lit("")).alias("text")
    )
    output_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        html_df.mapInArrow(extract_batches, html_df.schema)
        .select(output_row.alias("row"))
        .select("row.*")
    )
