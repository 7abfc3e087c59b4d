"""Tables printed in documents (card details), as cells per page row.

A document reader returns, for every page, its table as rows of cell texts;
row 0 of each page is the header.  Column order may differ between
documents, so cells are aligned to columns by header name, never by
position alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CARD_COLUMNS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
CELL_SCHEMA = "doc_path string, page int, row int, cells array<string>"


def align_by_header(cells: DataFrame, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """One row per data row (row > 0), cells placed under their header names.

    Missing trailing cells are NULL and extra cells are ignored.  Each data
    row is joined to its page's header row, a table with one row per page,
    so a page's size never matters to any single task beyond its own rows.
    """
    headers = (cells.where(F.col("row") == 0)
               .select("doc_path", "page", F.col("cells").alias("_header")))
    data = cells.where(F.col("row") > 0)
    joined = data.join(headers, ["doc_path", "page"], "left")
    picked = []
    for name in columns:
        pos = F.array_position(F.col("_header"), name).cast("int")
        picked.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos)).alias(name))
    return joined.select("doc_path", "page", "row", *picked)


def read_document_cells(spark: SparkSession, path: str,
                        extractor: Callable[[bytes], Sequence[Sequence[Sequence[str | None]]]],
                        recursive: bool = True) -> DataFrame:
    """Scan document files and let ``extractor`` turn each into page tables.

    ``extractor(content)`` returns a list of pages, each a list of rows of
    cell texts.  Files are read by Spark's ``binaryFile`` source, so
    documents spread over all tasks; the extractor must be importable or
    picklable on executors.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", str(recursive).lower())
             .load(path).select("path", "content"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_path, content in zip(batch["path"], batch["content"]):
                for page_no, page in enumerate(extractor(bytes(content))):
                    for row_no, row in enumerate(page):
                        out.append((doc_path, page_no, row_no, list(row)))
            yield pd.DataFrame(out, columns=["doc_path", "page", "row", "cells"])

    return files.mapInPandas(extract, CELL_SCHEMA)


def read_document_tables(spark: SparkSession, path: str, extractor,
                         columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Stack the tables of every page of every document under ``path``."""
    return align_by_header(read_document_cells(spark, path, extractor), columns)
